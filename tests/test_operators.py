"""DataFrame operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import (
    column_values,
    date_spine,
    deduplicate,
    generate_series,
    intervals_between,
    group_by_position,
    keep_greatest,
    pivot,
    rank_columns,
    select_all_except,
    tagged_difference,
    top_k_per_group,
    union_relations,
    unpivot,
    blank_strings_to_null,
)


def test_deduplicate_keeps_first_by_order(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1), (None, "d", 1), (None, "e", 3)],
                               "user_id int, event string, version int")
    out = deduplicate(df, ["user_id"], [F.col("version").desc()])
    assert sorted(((r.user_id, r.version) for r in out.collect()), key=str) == sorted([(1, 2), (2, 1), (None, 3)], key=str)


def test_keep_greatest_null_lowest_and_total_ties(spark):
    rows = [("k", 2, None, "x"), ("k", 2, 5, "a"), ("k", 1, 9, "z"), ("j", None, None, "m"), ("j", None, None, "n"),
            ("j", None, None, "n")]
    df = spark.createDataFrame(rows, "key string, ts int, upd int, other string")
    got = {r.key: (r.ts, r.upd, r.other) for r in keep_greatest(df, ["key"], ["ts", "upd"]).collect()}
    assert got == {"k": (2, 5, "a"), "j": (None, None, "n")}
    assert keep_greatest(df, ["key"], ["ts", "upd"]).columns == df.columns


def test_rank_columns_and_top_k_ties(spark):
    df = spark.createDataFrame([("d", "a", 5.0), ("d", "b", 5.0), ("d", "c", 1.0), ("e", "x", -2.0)],
                               "day string, coin string, v double")
    ranked = {(r.day, r.coin): (r.up, r.down) for r in
              rank_columns(df, ["day"], "v", {"up": True, "down": False}).collect()}
    assert ranked == {("d", "a"): (1, 2), ("d", "b"): (1, 2), ("d", "c"): (3, 1), ("e", "x"): (1, 1)}
    top = top_k_per_group(df, ["day"], [F.col("v").desc()], 1)
    assert sorted(r.coin for r in top.collect()) == ["a", "b", "x"]


def test_pivot_counts_zero_for_empty_and_exact_match(spark):
    df = spark.createDataFrame([("c1", "USD"), ("c1", "usd"), ("c1", "USD"), ("c2", None), ("c3", "EUR")],
                               "coin string, quote string")
    out = pivot(df, ["coin"], "quote", ["USD", "EUR"])
    assert out.columns == ["coin", "usd", "eur"]
    got = {r.coin: (r.usd, r.eur) for r in out.collect()}
    assert got == {"c1": (2, 0), "c2": (0, 0), "c3": (0, 1)}
    with pytest.raises(ValueError):
        pivot(df, ["coin"], "quote", ["USD", "usd"])


def test_pivot_other_aggregates(spark):
    df = spark.createDataFrame([("g", 1), ("g", 3), ("h", 3)], "k string, v int")
    out = pivot(df, ["k"], "v", [3], agg="max", cmp=">=", then_value=10, else_value=-1, prefix="ge ")
    assert out.columns == ["k", "ge_3"]
    assert {r.k: r.ge_3 for r in out.collect()} == {"g": 10, "h": 10}
    avg = pivot(df, ["k"], "v", [3], agg="avg")
    assert {r.k: r["3"] if "3" in avg.columns else r[1] for r in avg.collect()}["g"] == pytest.approx(0.5)


def test_unpivot_keeps_null_values(spark):
    df = spark.createDataFrame([(1, "a", 2.0, None, "drop")], "id int, name string, x double, y double, junk string")
    out = unpivot(df, cast_to="double", exclude=["ID", "name"], remove=["junk"])
    assert out.columns == ["id", "name", "field_name", "value"]
    assert sorted((r.field_name, r.value) for r in out.collect()) == [("x", 2.0), ("y", None)]
    with pytest.raises(ValueError):
        unpivot(df, exclude=["id", "name", "x", "y", "junk"])


def test_union_relations_first_type_wins_and_lineage(spark):
    a = spark.createDataFrame([("pi", 1)], "v string, a int")
    b = spark.createDataFrame([(3, 2.5)], "V int, b double")
    out = union_relations([("first", a), ("second", b)])
    assert out.columns == ["_source_relation", "v", "a", "b"]
    assert dict(out.dtypes)["v"] == "string"
    rows = sorted(out.collect(), key=lambda r: r._source_relation)
    assert (rows[0].v, rows[0].a, rows[0].b) == ("pi", 1, None)
    assert (rows[1].v, rows[1].a, rows[1].b) == ("3", None, 2.5)
    only_v = union_relations([("first", a), ("second", b)], include=["V"], source_column_name=None)
    assert only_v.columns == ["v"]
    cast = union_relations([("first", a), ("second", b)], column_override={"A": "bigint"})
    assert dict(cast.dtypes)["a"] == "bigint"
    filtered = union_relations([("first", a), ("second", b)], where=F.lit(False))
    assert filtered.count() == 0
    with pytest.raises(ValueError):
        union_relations([("first", a)], include=["v"], exclude=["a"])
    with pytest.raises(ValueError):
        union_relations([("first", a)], exclude=["v", "a"])


def test_generate_series_and_spines(spark):
    assert [r[0] for r in generate_series(spark, 4).collect()] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        generate_series(spark, 0)
    days = [r[0] for r in date_spine(spark, "day", "2026-01-30", "2026-02-02").collect()]
    assert days == [dt.date(2026, 1, 30), dt.date(2026, 1, 31), dt.date(2026, 2, 1)]
    months = [r[0] for r in date_spine(spark, "month", dt.date(2026, 1, 31), dt.date(2026, 4, 1)).collect()]
    assert months == [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
    hours = date_spine(spark, "hour", dt.datetime(2026, 1, 1, 22), dt.datetime(2026, 1, 2, 1))
    assert hours.columns == ["date_hour"]
    assert [r[0] for r in hours.collect()][-1] == dt.datetime(2026, 1, 2, 0)
    with pytest.raises(ValueError):
        date_spine(spark, "day", "2026-01-02", "2026-01-02")


def test_intervals_count_boundaries():
    assert intervals_between("2026-03-31", "2026-04-01", "quarter") == 1
    assert intervals_between("2026-01-04", "2026-01-05", "week") == 1  # Sunday to Monday
    assert intervals_between("2026-01-05", "2026-01-11", "week") == 0
    assert intervals_between("2026-01-01 10:30:00", "2026-01-01 12:15:00", "hour") == 2


def test_tagged_difference_set_semantics(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "X"), (4, None)], "k int, v string")
    got = sorted(tuple(r) for r in tagged_difference(a, b).collect())
    assert got == [("a_minus_b", 2, "x"), ("a_minus_b", 3, "y"), ("b_minus_a", 2, "X"), ("b_minus_a", 4, None)]


def test_select_all_except_and_blank_to_null(spark):
    df = spark.createDataFrame([("a", "", " ", 1)], "Coin string, Description string, note string, n int")
    out = select_all_except(df, ["description", "N"], prefix="p_", suffix="_x")
    assert out.columns == ["p_Coin_x", "p_note_x"]
    assert select_all_except(df, df.columns).columns == []
    blank = blank_strings_to_null(df).first()
    assert (blank.Description, blank.note, blank.n) == (None, " ", 1)


def test_column_values_order_and_limit(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), (None,), ("c",)], "v string")
    rows = [tuple(r) for r in column_values(df, "v").collect()]
    assert rows == [(None, 2), ("a", 2), ("b", 1), ("c", 1)]
    assert [tuple(r) for r in column_values(df, "v", max_records=1).collect()] == [(None, 2)]


def test_group_by_position(spark):
    df = spark.createDataFrame([(1, "x", 5), (1, "x", 6), (None, "y", 7)], "a int, b string, c int")
    out = group_by_position(df, 2, F.count(F.lit(1)).alias("n"))
    assert sorted(((r.a, r.b, r.n) for r in out.collect()), key=str) == sorted([(1, "x", 2), (None, "y", 1)], key=str)
    with pytest.raises(ValueError):
        group_by_position(df, 4)


def test_single_value_default_and_null(spark):
    from ledgerline.operators import attach_single_value, single_value

    df = spark.createDataFrame([(5,), (7,)], "v int").coalesce(1)
    assert tuple(single_value(df).first()) == (5, True)
    assert tuple(single_value(df.limit(0), default=-1).first()) == (-1, False)
    nulls = spark.createDataFrame([(None,)], "v int")
    assert tuple(single_value(nulls, default=-1).first()) == (None, True)
    table = spark.createDataFrame([("a",), ("b",)], "k string")
    out = attach_single_value(table, single_value(df.limit(0), default=3, name="v"), "v")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 3), ("b", 3)]


def test_ranks_by_counting_matches_window_rank(spark):
    from ledgerline.operators.ranking import ranks_by_counting

    rows = [("d1", float(v % 7), f"c{i}") for i, v in enumerate(range(40))] + \
           [("d2", 1.0, "x"), ("d2", 1.0, "y"), ("d2", -3.5, "z"), ("d3", None, "n"), ("d3", 2.0, "m")]
    df = spark.createDataFrame(rows, "day string, v double, coin string")
    want = {(r.day, r.coin): (r.up, r.down) for r in
            rank_columns(df.where("v IS NOT NULL"), ["day"], "v", {"up": True, "down": False}).collect()}
    for buckets in (1, 3, 64):
        got = ranks_by_counting(df, ["day"], "v", {"up": True, "down": False}, buckets=buckets)
        got = {(r.day, r.coin): (r.up, r.down) for r in got.collect()}
        assert got.pop(("d3", "n")) == (None, None)
        assert got == want
