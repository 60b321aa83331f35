"""Price series on small made-up snapshots with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import backfill, prices
from ledgerline.plans.backfill import backfill_by_week
from ledgerline.plans.staging import read_staging, stage_snapshots
from tests.compare import diff


def day(number: int) -> dt.date:
    return dt.date(2026, 1, number)


def staged(spark, rows):
    return spark.createDataFrame(rows, "coin_id string, ingestion_date date, current_price_usd double, market_cap_usd double")


def test_price_history_has_no_gaps(spark):
    snapshots = staged(spark, [("a", day(2), 5.0, None), ("a", day(3), None, None), ("a", day(6), 0.0, None),
                               ("b", day(1), None, None), (None, day(1), 1.0, None), ("c", day(4), -1.0, None)])
    archive = spark.createDataFrame(
        [("a", day(3), "7.5"), ("a", day(3), "7.5"), ("a", day(2), "9"), ("a", day(4), "N/A"), ("a", day(7), "1e1"),
         ("b", day(1), ""), ("d", day(1), "2"), ("a ", day(1), "3")], "coin_id string, quote_date date, close_price string")
    found = prices.complete_price_history(snapshots, archive).orderBy("coin_id", "quote_date").collect()
    assert [tuple(row) for row in found] == [
        ("a", day(2), 5.0, "staged"), ("a", day(3), 7.5, "archive"), ("a", day(4), 7.5, "carried"),
        ("a", day(5), 7.5, "carried"), ("a", day(6), 0.0, "staged"), ("a", day(7), 10.0, "archive"),
        ("a ", day(1), 3.0, "archive"), ("c", day(4), -1.0, "staged"), ("d", day(1), 2.0, "archive")]


def test_risk_of_a_fall_and_a_recovery(spark):
    rows = [("a", day(k), price, 1.0) for k, price in enumerate([10.0, 20.0, 5.0, 0.0, 10.0], 1)]
    found = prices.coin_risk_profile(staged(spark, rows + [("b", day(1), 3.0, 1.0), ("c", day(1), None, 1.0)]))
    by_coin = {row.coin_id: tuple(row)[1:] for row in found.collect()}
    # Returns of a: 1, -0.75 and 1 (the day without a price doesn't count).
    assert by_coin["a"] == pytest.approx((4, 0.0, (2 * 3.0625 / 3 / 2) ** 0.5, 0.75))
    assert by_coin["b"] == (1, 0.0, None, 0.0) and len(by_coin) == 2


def test_index_ignores_coins_that_enter_or_leave(spark):
    rows = [("a", day(1), 10.0, 300.0), ("b", day(1), 1.0, 100.0), ("a", day(2), 11.0, 1.0), ("b", day(2), 1.0, 1.0),
            ("new", day(3), 9.0, 9e9), ("a", day(4), 22.0, 5.0)]
    found = prices.market_index_daily(staged(spark, rows)).orderBy("report_date").collect()
    assert [(row.members, row.report_date.day) for row in found] == [(0, 1), (2, 2), (0, 3), (1, 4)]
    assert [row.index_level for row in found] == pytest.approx([100, 107.5, 107.5, 215])
    assert found[0].day_return is None and found[1].day_return == pytest.approx(0.075)


def test_candles_take_the_latest_update_of_the_first_and_last_load(spark):
    quotes = [(6, 5, "2026-01-01T01:00:00Z"), (6, 4, "2026-01-01T02:00:00Z"), (6, 9, None), (9, 1, None), (9, 1, None),
              (12, 3, None), (12, '"n/a"', None)]
    rows = [(dt.datetime(2026, 1, 1, hour), f'{{"id": "a", "current_price": {price}, "last_updated": '
             + (f'"{updated}"}}' if updated else "null}")) for hour, price, updated in quotes]
    raw = spark.createDataFrame(rows, "ingestion_timestamp timestamp_ntz, raw_payload string")
    assert [tuple(row) for row in prices.daily_price_candles(raw).collect()] == [("a", day(1), 4.0, 9.0, 1.0, 3.0, 3)]


def test_stopped_backfill_resumes_at_the_first_unfinished_week(spark, scratch_dir, monkeypatch):
    rows = [(dt.datetime(2026, 1, number, 6), f'{{"id": "{coin}", "current_price": {number}}}')
            for number in (1, 2, 7, 8, 9, 23) for coin in "aab"]
    raw = spark.createDataFrame(rows, "ingestion_timestamp timestamp_ntz, raw_payload string")
    staging, log = f"{scratch_dir}/staging", f"{scratch_dir}/log"
    old = raw.withColumn("ingestion_timestamp", F.col("ingestion_timestamp") - F.expr("INTERVAL 60 DAYS"))
    stage_snapshots(old).write.partitionBy("ingestion_date").parquet(staging)

    tried = []

    def restage(session, source, path, days):
        tried.append(days[0])
        if tried == [day(1), day(8)]:
            raise RuntimeError("stopped in the second week")
        return backfill_restage(session, source, path, days)

    backfill_restage = backfill.restage_days
    monkeypatch.setattr(backfill, "restage_days", restage)
    with pytest.raises(RuntimeError):
        backfill_by_week(spark, raw, staging, log)
    found = backfill_by_week(spark, raw, staging, log).orderBy("week_number").collect()
    assert tried == [day(1), day(8), day(8), day(15), day(22)]
    assert [tuple(row) for row in found] == [(1, day(1), day(8), 9, 6), (2, day(8), day(15), 6, 4), (3, day(15), day(22), 0, 0),
                                             (4, day(22), day(29), 3, 2)]
    assert not diff([tuple(r) for r in read_staging(spark, staging).collect()],
                    [tuple(r) for r in stage_snapshots(raw).collect()])
    assert [tuple(r)[1:] for r in backfill_by_week(spark, raw.limit(0), f"{scratch_dir}/none", f"{scratch_dir}/log2").collect()] == [
        (dt.date(2026, 1, 1), dt.date(2026, 1, 8), 0, 0)]
