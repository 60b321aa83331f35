"""Jobs over several sources of coins, on small made-up rows with known results."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators.asof import attach_latest
from ledgerline.plans import coins
from ledgerline.plans.attributes import extend_attribute_history


def day(number: int) -> dt.date:
    return dt.date(2026, 1, number)


def test_latest_earlier_row_matches_a_plain_search(spark):
    draw = random.Random(4)

    def moment():
        return dt.datetime(2026, 1, draw.randint(1, 6), draw.randint(0, 3))

    history = {(draw.choice("abc"), moment()): k for k in range(40)}
    asked = [(draw.choice("abcd"), moment(), k) for k in range(60)] + [("a", None, 60), (None, moment(), 61)]
    asked += asked[:3]
    found = attach_latest(
        spark.createDataFrame(asked, "coin string, at timestamp_ntz, number long"),
        spark.createDataFrame([(*key, k) for key, k in history.items()], "coin string, at timestamp_ntz, price long"),
        ["coin"], "at", "quote").collect()

    def expected(coin, at):
        earlier = [(then, k) for (name, then), k in history.items() if at and name == coin and then <= at]
        return max(earlier, default=None)

    assert sorted((row.number, row.quote and tuple(row.quote)) for row in found) == sorted(
        (number, expected(coin, at)) for coin, at, number in asked)


def test_listings_that_touch_open_and_close_on_one_day(spark):
    rows = [(2, "a", day(1), day(3)), (2, "a", day(3), None), (1, "a", day(3), day(3)), (1, "a", day(3), day(3)),
            (None, "a", day(5), None), (7, "a ", None, day(3))]
    found = coins.venue_listing_history(
        spark.createDataFrame(rows, "venue_id long, coin_id string, listed_from date, listed_until date"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", day(1), [2], []), ("a", day(3), [1, 2], [1, 2]), ("a", day(5), [], []), ("a ", day(3), [], [7])]


def test_gaps_lie_between_the_files_around_them(spark):
    names = ["2026/01/02/b", "2026/01/02/a", "2026/01/03/a", "2026/01/06/z", "2026/01/06/c", "2026/02/30/a", "2026/01/08/a"]
    files = [(f"stage/quotehub/{name}",) for name in names] + [("Stage/quotehub/2026/01/04/a",), (None,), ("2026/01/05/a",)]
    found = coins.landing_delivery_gaps(spark.createDataFrame(files * 2, "file_name string")).collect()
    at = "stage/quotehub/2026/01/"
    assert sorted(map(tuple, found)) == [(f"{at}03/a", f"{at}06/c", day(4), day(5), 2), (f"{at}06/z", f"{at}08/a", day(7), day(7), 1)]


def test_registry_names_coins_by_profile_first(spark):
    staged = spark.createDataFrame([("b", day(2), "old", "Old"), ("b", day(4), None, "New"), ("a", day(3), "x", "X"), (None, day(1), "n", "N")],
                                   "coin_id string, ingestion_date date, symbol string, coin_name string")
    profiles = spark.createDataFrame([("a", None, "A", None), ("é", None, "e", None)],
                                     "coin_id string, symbol string, coin_name string, updated_at timestamp_ntz")
    listings = spark.createDataFrame([("b",), ("b",), ("Z",)], "coin_id string")
    archive = spark.createDataFrame([("b", day(1)), ("a ", None)], "coin_id string, quote_date date")
    found = coins.coin_registry(staged, profiles, listings, archive).orderBy("coin_number").collect()
    assert [tuple(row) for row in found] == [
        (1, "Z", None, None, ["listings"], None, None),
        (2, "a", None, "A", ["feed", "profiles"], day(3), day(3)),
        (3, "a ", None, None, ["archive"], None, None),
        (4, "b", None, "New", ["archive", "feed", "listings"], day(1), day(4)),
        (5, "é", None, "e", ["profiles"], None, None)]


def test_attribute_history_is_the_same_in_one_run_or_day_by_day(spark, scratch_dir):
    rows = [("a", day(1), "x", "X", None), ("a", day(2), "x", "X", None), ("a", day(4), "x", "X", 1.0),
            ("a", day(5), "x", "X", None), ("a", day(6), None, "X", None), ("b", day(5), None, None, None),
            ("b", day(6), None, None, None), (None, day(1), "n", "N", None)]
    staged = spark.createDataFrame(rows, "coin_id string, ingestion_date date, symbol string, coin_name string, max_supply double")
    at_once = extend_attribute_history(spark, staged, f"{scratch_dir}/once").collect()
    (staged.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{scratch_dir}/daily/run-00000009-stopped"))
    for number in (1, 2, 2, 4, 5, 6, 6):
        daily = extend_attribute_history(spark, staged.where(staged.ingestion_date == day(number)), f"{scratch_dir}/daily")
    assert set(at_once) == set(daily.collect())
    assert sorted(map(tuple, at_once), key=str) == [
        ("a", 1, "x", "X", None, day(1), day(4)), ("a", 2, "x", "X", 1.0, day(4), day(5)),
        ("a", 3, "x", "X", None, day(5), day(6)), ("a", 4, None, "X", None, day(6), None),
        ("b", 1, None, None, None, day(5), None)]
