"""The market pipeline on small raw tables built here.

Payloads are made up for the tests; they mimic a coin-markets feed,
including its dirt (missing keys, JSON nulls, numeric text, zone suffixes).
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import market_checks, marts
from ledgerline.plans.refresh import RefreshPaths, run_daily_refresh
from ledgerline.plans.staging import (
    STAGING_COLUMNS,
    read_staging,
    restage_days,
    run_incremental,
    stage_snapshots,
)
from ledgerline.plans.tables import JOURNAL_DIR, read_mark
from ledgerline.sources.landing import RAW_SCHEMA, append_raw, load_lines, load_report, read_raw
from ledgerline.streaming.staging import merge_into_staging
from tests.compare import diff


def payload(coin, cap, change, high, low, circ, maxs, price=10.0, rank=1, updated="2026-04-01T05:00:00.000Z",
            **extra):
    body = {"symbol": coin[:3] if isinstance(coin, str) else "x", "name": f"{coin} coin",
            "current_price": price, "market_cap": cap, "market_cap_rank": rank, "high_24h": high, "low_24h": low, "circulating_supply": circ,
            "max_supply": maxs, "last_updated": updated}
    if coin is not ...:
        body["id"] = coin
    if change is not ...:
        body["price_change_percentage_24h"] = change
    body.update(extra)
    return json.dumps(body)


T1 = dt.datetime(2026, 4, 1, 6)
T2 = dt.datetime(2026, 4, 1, 18)
T3 = dt.datetime(2026, 4, 2, 6)

# The worked example: alpha is superseded by a later load the same day, beta
# has no maximum supply, gamma has no high and a zero maximum supply, one
# payload lacks its id key, and alpha's next day has a zero cap and no change.
EXAMPLE = [
    (T1, payload("alpha", 500, 1.0, 11, 9, 10, 30)),
    (T1, payload("beta", 300, 5.0, 6, 5, 10, None)),
    (T1, payload("gamma", 100, -2.0, None, 1, 10, 0)),
    (T1, payload(..., 999, 9.0, 1, 1, 1, 1)),
    (T2, payload("alpha", 600, 5.0, 12, 9, 10, 30)),
    (T3, payload("alpha", 0, ..., 12, 12, 30, 30)),
]


@pytest.fixture
def example_raw(spark):
    return spark.createDataFrame([(t, "quotehub", p) for t, p in EXAMPLE],
                                 "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string")


def by_key(df, *cols):
    return {tuple(r[c] for c in ("report_date", "coin_id")): tuple(r[c] for c in cols) for r in df.collect()}


def test_worked_example(example_raw):
    staged = stage_snapshots(example_raw)
    assert staged.columns == STAGING_COLUMNS
    keys = {(r.coin_id, str(r.ingestion_date)): r.surrogate_key for r in staged.collect()}
    assert keys == {("alpha", "2026-04-01"): "2b6e4c1c39355ee5f154e5214a1394db",
                    ("beta", "2026-04-01"): "95f74b7625915f85a2649d7eaee16a23",
                    ("gamma", "2026-04-01"): "e3c180f67b6ba4d7c1fd245de69319db",
                    ("alpha", "2026-04-02"): "b01331b750d146f09b185d7d898a2972"}
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    summary = by_key(marts.daily_market_summary(staged), "price_range_usd", "pct_supply_in_circulation")
    assert summary == {(d1, "alpha"): (3.0, 33.33), (d1, "beta"): (1.0, None), (d1, "gamma"): (None, None),
                       (d2, "alpha"): (0.0, 100.0)}
    dom = by_key(marts.market_dominance(staged), "total_market_cap_usd", "market_dominance_pct")
    assert dom == {(d1, "alpha"): (1000.0, 60.0), (d1, "beta"): (1000.0, 30.0), (d1, "gamma"): (1000.0, 10.0),
                   (d2, "alpha"): (0.0, None)}
    movers = by_key(marts.top_movers_daily(staged), "rank_by_gain", "rank_by_loss")
    assert movers == {(d1, "alpha"): (1, 2), (d1, "beta"): (1, 2), (d1, "gamma"): (3, 1)}


def test_worked_example_checks(example_raw):
    staged = stage_snapshots(example_raw)
    report = market_checks.mart_checks(marts.daily_market_summary(staged), marts.market_dominance(staged),
                                       marts.top_movers_daily(staged))
    failing = [(r.model, r.check_name, r.failures) for r in report.collect() if r.status == "fail"]
    assert failing == [("market_dominance", "not_null_market_dominance_pct", 1)]
    assert all(r.status == "pass" for r in market_checks.staging_checks(staged).collect())


def test_dirty_payload_typing(spark):
    # Made-up payloads with the kinds of dirt a live feed delivers.
    rows = [
        (T1, '{"id": "a", "current_price": "1.5", "market_cap_rank": 2.7, "last_updated": "2026-04-01T05:00:00Z"}'),
        (T1, '{"id": "b", "current_price": "n/a", "market_cap_rank": "12", "last_updated": "2026-04-01 05:00:00"}'),
        (T1, '{"id": "c", "current_price": -3, "market_cap_rank": -2.7, "last_updated": "2026-04-01T05:00:00+02:00"}'),
        (T1, '{"id": null, "current_price": 1}'),
        (T1, '{"id": "d ", "current_price": true, "last_updated": 1234}'),
        (T1, '{"symbol": "no id"}'),
        (T1, 'not json'),
        (T1, '{"id": "e", "id": "f"}'),
    ]
    raw = spark.createDataFrame([(t, "quotehub", p) for t, p in rows],
                                "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string")
    got = {r.coin_id: (r.current_price_usd, r.market_cap_rank, r.coin_last_updated_at)
           for r in stage_snapshots(raw).collect()}
    five = dt.datetime(2026, 4, 1, 5)
    assert got == {"a": (1.5, 2, five), "b": (None, 12, five), "c": (-3.0, -2, five), None: (1.0, None, None),
                   "d ": (None, None, None)}


def test_latest_update_breaks_load_ties(spark):
    rows = [(T1, payload("a", 1, 1.0, 1, 1, 1, 1, updated="2026-04-01T04:00:00Z")),
            (T1, payload("a", 2, 1.0, 1, 1, 1, 1, updated="2026-04-01T05:00:00Z")),
            (T1, payload("a", 3, 1.0, 1, 1, 1, 1, updated=None))]
    raw = spark.createDataFrame([(t, "quotehub", p) for t, p in rows],
                                "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string")
    assert [r.market_cap_usd for r in stage_snapshots(raw).collect()] == [2.0]


def _raw_rows(spark, n_days=4, coins=("a", "b", "c")):
    rows = []
    for d in range(n_days):
        for h in (6, 18):
            t = dt.datetime(2026, 1, 1 + d, h)
            for i, c in enumerate(coins):
                rows.append((t, "quotehub", payload(c, 100 * (d + 1) + h + i, float(h - 12 + i), 5, 1, 1, 2)))
    return spark.createDataFrame(rows, "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string")


def test_incremental_runs_equal_rebuild(spark, scratch_dir):
    raw = _raw_rows(spark)
    target = os.path.join(scratch_dir, "staging")
    cut = dt.datetime(2026, 1, 2, 12)
    first = run_incremental(spark, raw.where(F.col("ingestion_timestamp") <= F.lit(cut)), target)
    assert first["mark"] is None
    assert read_mark(spark, target) == dt.datetime(2026, 1, 2, 6)
    second = run_incremental(spark, raw, target)
    assert second["mark"] == dt.datetime(2026, 1, 2, 6) and second["days"] == 3
    expected = [tuple(r) for r in stage_snapshots(raw).collect()]
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()], expected)
    third = run_incremental(spark, raw, target)
    assert third["days"] == 0
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()], expected)


def test_incremental_first_run_on_empty_input(spark, scratch_dir):
    raw = _raw_rows(spark).limit(0)
    target = os.path.join(scratch_dir, "staging")
    run_incremental(spark, raw, target)
    assert read_staging(spark, target).count() == 0
    run_incremental(spark, _raw_rows(spark), target)
    assert read_staging(spark, target).count() == 12


def test_stopped_first_run_is_made_good(spark, scratch_dir):
    raw = _raw_rows(spark)
    target = os.path.join(scratch_dir, "staging")
    staged = stage_snapshots(raw)
    # A first run stopped partway: the last day is stored, and no mark.
    staged.where(F.col("ingestion_date") == "2026-01-04").write.partitionBy("ingestion_date").parquet(target)
    run_incremental(spark, raw, target)
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()], [tuple(r) for r in staged.collect()])


def test_stopped_swap_is_finished_by_next_run(spark, scratch_dir):
    raw = _raw_rows(spark)
    target = os.path.join(scratch_dir, "staging")
    run_incremental(spark, raw.where(F.col("ingestion_timestamp") < F.lit(dt.datetime(2026, 1, 3))), target)
    # A run stopped after journaling: the merged days exist only in the journal.
    later = stage_snapshots(raw)
    later.write.mode("overwrite").parquet(os.path.join(target, JOURNAL_DIR))
    spark.createDataFrame([("journaled", dt.datetime(2026, 1, 4, 18))], "state string, mark timestamp_ntz") \
        .write.mode("overwrite").parquet(os.path.join(target, "_upsert_journal_state"))
    run_incremental(spark, raw, target)
    assert read_mark(spark, target) == dt.datetime(2026, 1, 4, 18)
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()],
                    [tuple(r) for r in stage_snapshots(raw).collect()])


def test_restage_days_repairs_only_chosen_days(spark, scratch_dir):
    raw = _raw_rows(spark)
    target = os.path.join(scratch_dir, "staging")
    morning = raw.where(F.hour("ingestion_timestamp") == 6)
    stage_snapshots(morning).write.partitionBy("ingestion_date").parquet(target)
    stale = read_staging(spark, target).limit(3).drop("ingestion_date")
    stale.write.parquet(os.path.join(target, "ingestion_date=2026-02-01"))
    report = restage_days(spark, raw, target, [dt.date(2026, 1, 2), dt.date(2026, 2, 1), dt.date(2026, 2, 2)])
    assert report["without_raw_rows"] == [dt.date(2026, 2, 1), dt.date(2026, 2, 2)]
    staged = read_staging(spark, target)
    hours = {(r.ingestion_date.day, r.ingestion_timestamp.hour) for r in staged.collect()}
    assert hours == {(1, 6), (2, 18), (3, 6), (4, 6)}


def test_stream_merge_equals_rebuild_in_any_order(spark, scratch_dir):
    raw = _raw_rows(spark).withColumn("file_name", F.lit(None).cast("string")) \
        .withColumn("line_number", F.lit(None).cast("bigint"))
    target = os.path.join(scratch_dir, "staging")
    late_first = raw.where(F.hour("ingestion_timestamp") == 18)
    early = raw.where(F.hour("ingestion_timestamp") == 6)
    merge_into_staging(spark, late_first, target)
    merge_into_staging(spark, early, target)
    merge_into_staging(spark, early, target)  # a replayed batch
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()],
                    [tuple(r) for r in stage_snapshots(raw).collect()])


def test_load_lines_and_report(spark):
    # Made-up staged file lines, one per way a line can be accepted or not.
    lines = [("f1", 1, '{"id": "a"}'), ("f1", 2, ""), ("f1", 3, "null"), ("f1", 4, '\ufeff {"id": "b"} '),
             ("f1", 5, '{"id": "c"'), ("f2", 1, '{"id": "d"} }'), ("f2", 2, '{"id": "e", "id": "e"}'),
             ("f2", 3, "  \t"), ("f2", 4, '{"id": "a"}')]
    df = spark.createDataFrame(lines, "file_name string, line_number long, line string")
    loaded = load_lines(df, dt.datetime(2026, 4, 1, 12))
    got = sorted((r.file_name, r.line_number, r.raw_payload) for r in loaded.collect())
    assert got == [("f1", 1, '{"id": "a"}'), ("f1", 4, '{"id": "b"}'), ("f2", 4, '{"id": "a"}')]
    assert {r.ingestion_timestamp for r in loaded.collect()} == {dt.datetime(2026, 4, 1, 12)}
    report = {r.file_name: (r.lines, r.loaded, r.rejected, r.blank) for r in load_report(df).collect()}
    assert report == {"f1": (5, 2, 2, 1), "f2": (4, 1, 2, 1)}


def _write_landing(folder, name, lines):
    import gzip

    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_daily_refresh_stops_after_failed_step(spark, scratch_dir, example_raw):
    raw_path = os.path.join(scratch_dir, "raw")
    append_raw(example_raw, raw_path)
    landing = os.path.join(scratch_dir, "landing")
    _write_landing(landing, "day/markets.json.gz", [payload("delta", 50, 1.0, 2, 1, 1, 2, rank=4)])
    paths = RefreshPaths(landing=landing, raw=raw_path, staging=os.path.join(scratch_dir, "staging"),
                         summary=os.path.join(scratch_dir, "summary"),
                         dominance=os.path.join(scratch_dir, "dominance"),
                         check_failures=os.path.join(scratch_dir, "failures"))
    late = run_daily_refresh(spark, paths, dt.datetime(2026, 4, 3, 12))
    statuses = [r.status for r in late.orderBy("step_order").collect()]
    assert statuses == ["ok", "ok", "ok", "ok", "ok", "ok", "ok", "failed"]
    assert read_raw(spark, raw_path).where(F.col("file_name").isNotNull()).count() == 1
    assert spark.read.parquet(os.path.join(scratch_dir, "failures", "market_dominance")).count() >= 1
    stale = run_daily_refresh(spark, RefreshPaths(**{**paths.__dict__, "landing": os.path.join(scratch_dir, "none")}),
                              dt.datetime(2026, 4, 9, 12))
    assert [r.status for r in stale.orderBy("step_order").collect()] == \
        ["failed", "skipped", "skipped", "skipped", "skipped", "skipped", "skipped", "skipped"]


def test_two_days_of_refresh_load_each_file_once_and_the_view_follows(spark, scratch_dir, caplog):
    landing, raw = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "raw")
    paths = RefreshPaths(landing=landing, raw=raw, movers_view="followed_movers",
                         **{name: os.path.join(scratch_dir, name)
                            for name in ("staging", "summary", "dominance", "check_failures")})
    for day in (1, 2):
        _write_landing(landing, f"{day}/markets.json.gz",
                       [payload(coin, 50, change + day, 2, 1, 1, 2, rank=4) for coin, change in (("delta", 1.0), ("eta", -3.0))])
        report = run_daily_refresh(spark, paths, dt.datetime(2026, 4, day, 12)).orderBy("step_order").collect()
        assert [row.status for row in report] == ["ok"] * 8
    loads = read_raw(spark, raw).groupBy("file_name").agg(F.min("ingestion_timestamp").alias("at"), F.count("*").alias("n"))
    assert sorted(map(tuple, loads.collect())) == [("1/markets.json.gz", dt.datetime(2026, 4, 1, 12), 2),
                                                   ("2/markets.json.gz", dt.datetime(2026, 4, 2, 12), 2)]
    movers = spark.newSession().table("followed_movers")
    assert movers.columns == marts.MOVERS_COLUMNS
    wanted = marts.top_movers_daily(read_staging(spark, paths.staging))
    assert not diff([tuple(r) for r in movers.collect()], [tuple(r) for r in wanted.collect()])
    assert movers.select("report_date").distinct().count() == 2
    run_daily_refresh(spark, RefreshPaths(**{**paths.__dict__, "landing": os.path.join(scratch_dir, "none")}),
                      dt.datetime(2026, 4, 3, 12))
    assert "step load failed" in caplog.text


def test_raw_schema_round_trip(spark, scratch_dir, example_raw):
    path = os.path.join(scratch_dir, "raw")
    append_raw(example_raw, path)
    back = read_raw(spark, path)
    assert back.schema == RAW_SCHEMA
    assert back.count() == len(EXAMPLE)
