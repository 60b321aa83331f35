"""Every check on a passing, a failing, an all-NULL and an empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.checks import (
    CheckSuiteFailed,
    RowCheck,
    TableCheck,
    accepted_range_check,
    graded_report,
    not_null_check,
    raise_on_error,
    rules,
    run_row_checks,
    run_table_checks,
    threshold_holds,
)


@pytest.fixture
def frames(spark):
    def make(rows, schema="k string, v double"):
        return spark.createDataFrame(rows, schema)
    return make


def n(df):
    return df.count()


def test_not_null(frames):
    assert n(rules.not_null(frames([("a", 1.0)]), "v")) == 0
    assert n(rules.not_null(frames([("a", None), ("b", 1.0)]), "v")) == 1
    assert n(rules.not_null(frames([("a", None), ("b", None)]), "v")) == 2
    assert n(rules.not_null(frames([]), "v")) == 0


def test_accepted_range(frames):
    ok = frames([("a", 0.0), ("b", 100.0)])
    assert n(rules.accepted_range(ok, "v", 0, 100)) == 0
    assert n(rules.accepted_range(frames([("a", -1.0), ("b", 101.0), ("c", 50.0)]), "v", 0, 100)) == 2
    assert n(rules.accepted_range(ok, "v", 0, 100, inclusive=False)) == 2
    assert n(rules.accepted_range(frames([("a", None)]), "v", 0, 100)) == 0
    assert n(rules.accepted_range(frames([]), "v", 0, 100)) == 0
    assert n(rules.accepted_range(frames([("a", 5.0)]), "v", min_value="v + 1")) == 1


def test_expression_is_true(frames):
    df = frames([("a", 2.0), ("b", 0.0), ("c", None)])
    assert n(rules.expression_is_true(df, "v >= 1")) == 1
    assert n(rules.expression_is_true(df, ">= 0", column="v")) == 0
    assert n(rules.expression_is_true(frames([("a", None)]), "v > 1")) == 0
    assert n(rules.expression_is_true(frames([]), "v > 1")) == 0


def test_not_empty_string(frames):
    df = frames([("", 1.0), ("  ", 1.0), ("\t", 1.0), ("x", 1.0), (None, 1.0)])
    assert n(rules.not_empty_string(df, "k")) == 2
    assert n(rules.not_empty_string(df, "k", trim_whitespace=False)) == 1
    assert n(rules.not_empty_string(frames([(None, 1.0)]), "k")) == 0
    assert n(rules.not_empty_string(frames([]), "k")) == 0


def test_unique_and_combination(frames):
    df = frames([("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 1.0), (None, 2.0)])
    assert [tuple(r) for r in rules.unique(df, "k").collect()] == [("a", 2)]
    assert n(rules.unique(frames([(None, 1.0), (None, 1.0)]), "k")) == 0
    combos = rules.unique_combination_of_columns(frames([(None, None), (None, None), ("a", 1.0)]), ["k", "v"])
    assert [tuple(r) for r in combos.collect()] == [(None, None, 2)]
    assert n(rules.unique_combination_of_columns(frames([]), ["k", "v"])) == 0


def test_accepted_and_not_accepted_values(frames):
    df = frames([("active", 1.0), ("ACTIVE", 1.0), (" active", 1.0), (None, 1.0), ("ACTIVE", 2.0)])
    got = sorted(tuple(r) for r in rules.accepted_values(df, "k", ["active", "delisted"]).collect())
    assert got == [(" active", 1), ("ACTIVE", 2)]
    forbidden = rules.not_accepted_values(df, "k", ["ACTIVE", "gone"])
    assert [tuple(r) for r in forbidden.collect()] == [("ACTIVE",)]
    assert n(rules.accepted_values(frames([(None, 1.0)]), "k", ["x"])) == 0
    assert n(rules.not_accepted_values(frames([]), "k", ["x"])) == 0


def test_not_constant(frames):
    df = frames([("a", 1.0), ("a", 1.0), ("a", None), ("b", 1.0), ("b", 2.0), ("c", None), ("d", 3.0)])
    got = sorted(tuple(r) for r in rules.not_constant(df, "v", ["k"]).collect())
    assert got == [("a", 3), ("d", 1)]
    assert n(rules.not_constant(frames([("a", None)]), "v", ["k"])) == 0
    assert n(rules.not_constant(frames([]), "v", ["k"])) == 0


def test_at_least_one(frames):
    df = frames([("a", None), ("a", None), ("b", 1.0)])
    assert [tuple(r) for r in rules.at_least_one(df, "v", ["k"]).collect()] == [("a", 2)]
    assert n(rules.at_least_one(frames([("a", 1.0)]), "v")) == 0
    assert n(rules.at_least_one(frames([("a", None)]), "v")) == 1
    assert n(rules.at_least_one(frames([]), "v")) == 1  # an empty table has no value at all


def test_not_null_proportion(frames):
    df = frames([("a", 1.0), ("a", None), ("b", 1.0), ("b", 2.0)])
    got = [tuple(r) for r in rules.not_null_proportion(df, "v", 0.75, group_by=["k"]).collect()]
    assert got == [("a", 0.5)]
    assert n(rules.not_null_proportion(frames([("a", None)]), "v", 0.5)) == 1
    assert n(rules.not_null_proportion(frames([]), "v", 0.5, group_by=["k"])) == 0


def test_relationships_where(spark):
    child = spark.createDataFrame([(1, 10, "x"), (2, 11, "x"), (3, 11, "x"), (4, None, "x"), (5, 12, None)],
                                  "id int, parent int, tag string")
    parent = spark.createDataFrame([(10, True), (11, False)], "pid int, live boolean")
    bad = rules.relationships_where(child, "parent", parent, "pid", from_condition=F.col("tag").isNotNull(),
                                    to_condition=F.col("live"))
    assert sorted(r.id for r in bad.collect()) == [2, 3]
    assert n(rules.relationships_where(child.limit(0), "parent", parent, "pid")) == 0
    assert n(rules.relationships_where(child, "parent", parent.limit(0), "pid")) == 4


def test_sequential_values(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("a", 4), ("b", 7), ("c", None)], "k string, v int")
    bad = sorted(tuple(r) for r in rules.sequential_values(df, "v", group_by=["k"]).collect())
    assert bad == [("a", 4, 2), ("a", 4, 4)]
    days = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 1, 2),), (dt.date(2026, 1, 5),)], "d date")
    assert [r.d for r in rules.sequential_values(days, "d", 1, "day").collect()] == [dt.date(2026, 1, 5)]
    assert n(rules.sequential_values(df.limit(0), "v")) == 0


def test_mutually_exclusive_ranges(spark):
    rows = [("a", 1, 3), ("a", 3, 5), ("a", 4, 6), ("a", 8, 8), ("b", 1, None), ("c", 2, 1)]
    df = spark.createDataFrame(rows, "k string, lo int, hi int")
    bad = rules.mutually_exclusive_ranges(df, "lo", "hi", ["k"])
    got = sorted((r.k, r.lo, r.lower_ok, r.next_ok) for r in bad.collect())
    assert got == [("a", 3, True, False), ("a", 8, False, True), ("b", 1, False, False), ("c", 2, False, True)]
    strict = rules.mutually_exclusive_ranges(df.where("k = 'a' AND lo < 4"), "lo", "hi", ["k"], gaps="required")
    assert [r.lo for r in strict.collect()] == [1]
    with pytest.raises(ValueError):
        rules.mutually_exclusive_ranges(df, "lo", "hi", gaps="sometimes")


def test_equal_rowcount_and_fewer_rows_than(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",), ("y",)], "g string")
    eq = {(r.g_a, r.g_b): (r.count_a, r.count_b, r.diff_count) for r in rules.equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {("x", "x"): (2, 1, 1), ("y", "y"): (1, 1, 0), (None, "z"): (None, 1, None)}
    fewer = {(r.g_a, r.g_b): r.row_count_delta for r in rules.fewer_rows_than(a, b, ["g"]).collect()}
    assert fewer == {("x", "x"): 1, ("y", "y"): 1, (None, "z"): None}
    strict = {(r.g_a, r.g_b): r.diff_count for r in rules.equal_rowcount(a, b, ["g"], strict=True).collect()}
    assert strict[(None, "z")] == 1
    total = rules.equal_rowcount(a, b).first()
    assert (total.count_a, total.count_b, total.diff_count) == (3, 3, 0)
    empty = rules.fewer_rows_than(a.limit(0), b).first()
    assert empty.row_count_delta == 0


def test_equality_and_cardinality(spark):
    a = spark.createDataFrame([(1, 1.004), (2, None), (2, None)], "k int, v double")
    b = spark.createDataFrame([(1, 1.0), (2, None), (3, 0.0)], "k int, v double")
    got = sorted(tuple(r) for r in rules.equality(a, b).collect())
    assert got == [("a_minus_b", 1, 1.004), ("b_minus_a", 1, 1.0), ("b_minus_a", 3, 0.0)]
    rounded = sorted(tuple(r) for r in rules.equality(a, b, precision=2).collect())
    assert rounded == [("b_minus_a", 3, 0.0)]
    with pytest.raises(ValueError):
        rules.equality(a, b.withColumnRenamed("v", "w"))
    card = sorted(tuple(r) for r in rules.cardinality_equality(a, "k", b, "k").collect())
    assert card == [(2, 1), (2, 2), (3, 1)]


def test_recency_freshness_and_recent_load(spark):
    ts = spark.createDataFrame([("a", dt.datetime(2026, 3, 29, 23)), ("b", dt.datetime(2026, 3, 31, 1)),
                                ("c", None)], "k string, t timestamp_ntz")
    as_of = dt.datetime(2026, 4, 1)
    stale = [(r.k, r.threshold) for r in rules.recency(ts, "t", "day", 2, as_of, group_by=["k"]).collect()]
    assert stale == [("a", dt.datetime(2026, 3, 30))]
    assert n(rules.recency(ts.limit(0), "t", "day", 2, as_of)) == 0
    fresh = rules.source_freshness(ts, "t", dt.datetime(2026, 4, 1, 1)).first()
    assert (fresh.age_seconds, fresh.status) == (86400, "pass")
    assert rules.source_freshness(ts, "t", dt.datetime(2026, 4, 1, 1, 0, 1)).first().status == "warn"
    assert rules.source_freshness(ts, "t", dt.datetime(2026, 4, 3, 2)).first().status == "error"
    empty = rules.source_freshness(ts.limit(0), "t", as_of).first()
    assert (empty.newest_load, empty.age_seconds, empty.status) == (None, None, "error")
    load = rules.recent_load(ts, "t", dt.datetime(2026, 3, 31, 1, 30)).first()
    assert (load.total_rows, load.recent_rows, load.passed) == (3, 1, True)
    assert rules.recent_load(ts, "t", dt.datetime(2026, 4, 5)).first().passed is False


def test_assert_equal_null_safe(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, None)], "a int, b int")
    assert n(rules.assert_equal(df, "a", "b")) == 2
    assert n(rules.assert_equal(df, "a", "b", null_safe=False)) == 1


def test_fused_suite_one_scan_and_stored_offenders(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1.0), (None, -1.0), ("c", None)], "k string, v double")
    checks = [not_null_check("k"), not_null_check("v"), accepted_range_check("v", min_value=0)]
    report = run_row_checks(df, checks, store_path=f"{scratch_dir}/failures")
    assert [tuple(r) for r in report.collect()] == [
        ("not_null_k", "k", 1, "fail"), ("not_null_v", "v", 1, "fail"), ("accepted_range_v", "v", 1, "fail")]
    stored = spark.read.parquet(f"{scratch_dir}/failures")
    assert sorted(r.check_name for r in stored.collect()) == ["accepted_range_v", "not_null_k", "not_null_v"]
    plan = df.agg(*[F.count_if(c.offends()) for c in checks])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1


def test_grading_thresholds(spark):
    df = spark.createDataFrame([(None,)] * 3 + [(1.0,)], "v double")
    checks = [RowCheck("nulls", "v", F.col("v").isNull(), warn_if="> 0", error_if="> 2"),
              RowCheck("nulls_late", "v", F.col("v").isNull(), warn_if="> 0", error_if="> 5"),
              RowCheck("none", "v", F.lit(False))]
    rows = [tuple(r) for r in graded_report(df, checks).collect()]
    assert rows == [("nulls", 3, "error"), ("nulls_late", 3, "warn"), ("none", 0, "pass")]
    with pytest.raises(CheckSuiteFailed):
        raise_on_error(graded_report(df, checks))
    assert threshold_holds(0, "< 1") and not threshold_holds(3, "!= 3")
    with pytest.raises(ValueError):
        threshold_holds(1, "more than one")


def test_ungrouped_ordered_checks_split_into_ranges_match_one_window(spark):
    import random

    rnd = random.Random(3)
    values = [rnd.choice([None] + list(range(30))) for _ in range(200)]
    df = spark.createDataFrame([(i, v, None if v is None else v + rnd.choice([0, 1, 2]))
                                for i, v in enumerate(values)], "id int, lo int, hi int")
    wanted = []
    present = sorted(v for v in values if v is not None)
    for before, value in zip(present, present[1:]):
        if value != before + 1:
            wanted.append((value, before))
    whole = rules.with_neighbours(df, [], ["lo", "hi", "id"], ["lo"]).collect()
    for rows in (1, 7, 50):
        found = rules.sequential_values(df.select("lo"), "lo", range_rows=rows)
        assert sorted(map(tuple, found.collect())) == sorted(wanted)
        split = rules.with_neighbours(df, [], ["lo", "hi", "id"], ["lo"], range_rows=rows)
        assert sorted(map(str, split.collect())) == sorted(map(str, whole))


def test_neighbours_in_text_order_need_no_window_over_all_rows(spark):
    names = ["b", "a", None, "é", "Z", "a", "", "z"]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(names)], "id int, name string")
    found = rules.with_neighbours(df, [], ["name", "id"], ["name", "id"], range_rows=3)
    in_order = sorted(enumerate(names), key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0]))
    ids = [k for k, _ in in_order]
    columns = ["__prev_id", "__next_id", "__is_first", "__is_last"]
    assert {row[0]: tuple(row[1:]) for row in found.select("id", *columns).collect()} == {
        k: (ids[at - 1] if at else None, ids[at + 1] if at + 1 < len(ids) else None, at == 0, at == len(ids) - 1)
        for at, k in enumerate(ids)}


def test_table_checks_of_any_kind_are_graded_by_their_own_number(spark, scratch_dir):
    a = spark.createDataFrame([(1, 5), (2, 5), (3, 7)], "k int, v int")
    b = spark.createDataFrame([(1, 5), (4, 4)], "k int, v int")
    report = run_table_checks([
        TableCheck("rows", a.where("v > 5")),
        TableCheck("keys", rules.unique(a, "v"), error_if="> 1"),
        TableCheck("counts", rules.equal_rowcount(a, b), F.sum("diff_count"), error_if="> 100"),
        TableCheck("diff", rules.equality(a, b), rules.diff_failures(), error_if="> 4"),
        TableCheck("none", a.where("v > 9"), F.sum("v")),
    ], scratch_dir)
    assert [tuple(row) for row in report.collect()] == [
        ("rows", 1, "error"), ("keys", 1, "warn"), ("counts", 1, "warn"), ("diff", 4, "warn"), ("none", 0, "pass")]
    assert spark.read.parquet(f"{scratch_dir}/diff").count() == 3


def test_verify_and_freshness_jobs_can_stop_the_run(spark, tables_small):
    from ledgerline.plans import jobs

    assert jobs.verify_recent_load(spark, tables_small).first().passed
    with pytest.raises(RuntimeError):
        jobs.verify_recent_load(spark, tables_small, as_of=dt.datetime(2026, 4, 5), fail_on_error=True)
    assert jobs.raw_source_freshness(spark, tables_small, as_of=dt.datetime(2026, 4, 3, 12)).first().status == "error"
    with pytest.raises(RuntimeError):
        jobs.raw_source_freshness(spark, tables_small, as_of=dt.datetime(2026, 4, 3, 12), fail_on_error=True)
