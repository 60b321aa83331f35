"""Data checks. Each returns the DataFrame of offending rows or groups.

The failure number of a check is the row count of its result unless the
function says otherwise. Every check is built from its violation predicate,
never by subtracting passing rows from a total, so SQL three-valued logic
decides what a NULL does: it passes range, expression and blank-text checks
and fails the ordered-range check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz_literal, trim_spaces
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.reshape import quote
from ledgerline.operators.setops import tagged_difference

Bound = float | int | str | Column | None


def _c(name: str) -> Column:
    return F.col(quote(name))


def _bound(b: Bound) -> Column:
    """A bound given as a Column, a SQL expression text or a literal value."""
    if isinstance(b, Column):
        return b
    if isinstance(b, str):
        return F.expr(b)
    return F.lit(b)


def _filtered(df: DataFrame, where: str | Column | None) -> DataFrame:
    return df.where(where) if where is not None else df


# Row-level violation predicates: true exactly when a row offends. The fused
# check runner evaluates many of them in one scan.

def not_null_violation(column: str) -> Column:
    """Offends when the value is NULL."""
    return _c(column).isNull()


def accepted_range_violation(column: str, min_value: Bound = None, max_value: Bound = None,
                             inclusive: bool = True) -> Column:
    """Offends when the value lies outside the bounds; NULL passes.

    The result is NULL (so the row passes) when the value is NULL.
    """
    c = _c(column)
    conds = []
    if min_value is not None:
        lo = _bound(min_value)
        conds.append(~(c >= lo) if inclusive else ~(c > lo))
    if max_value is not None:
        hi = _bound(max_value)
        conds.append(~(c <= hi) if inclusive else ~(c < hi))
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return F.coalesce(out, F.lit(False))


def expression_violation(expression: str | Column, column: str | None = None) -> Column:
    """Offends when the predicate is false; NULL passes.

    With ``column``, ``expression`` is a suffix such as ``">= 1"``.
    """
    if isinstance(expression, Column):
        pred = expression
    elif column is not None:
        pred = F.expr(f"{quote(column)} {expression}")
    else:
        pred = F.expr(expression)
    return F.coalesce(~pred, F.lit(False))


def empty_string_violation(column: str, trim_whitespace: bool = True) -> Column:
    """Offends when the text is ``''``, after trimming spaces by default; NULL passes."""
    c = trim_spaces(column) if trim_whitespace else _c(column)
    return F.coalesce(c == F.lit(""), F.lit(False))


# Checks returning offending rows or groups.

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(not_null_violation(column))


def accepted_range(df: DataFrame, column: str, min_value: Bound = None, max_value: Bound = None,
                   inclusive: bool = True, where: str | Column | None = None) -> DataFrame:
    """Rows outside the optional bounds (columns or expressions allowed); NULL passes."""
    return _filtered(df, where).where(accepted_range_violation(column, min_value, max_value, inclusive))


def expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None,
                       where: str | Column | None = None) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    return _filtered(df, where).where(expression_violation(expression, column))


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose text is empty (after trimming U+0020 by default)."""
    return df.where(empty_string_violation(column, trim_whitespace))


def unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(_c(column).isNotNull()).groupBy(_c(column).alias(column))
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence, count_name: str = "n_records") -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with their counts."""
    c = _c(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(c.alias(column))
            .agg(F.count(F.lit(1)).alias(count_name)))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """The distinct forbidden values that occur, in column ``value_field``."""
    c = _c(column)
    return df.where(c.isin(list(values))).select(c.alias("value_field")).distinct()


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = (),
                 count_name: str = "rows") -> DataFrame:
    """Groups whose non-NULL values are all equal (at least one present).

    Uses ``min == max`` rather than a distinct count, so no second shuffle
    is needed. An all-NULL group passes; a single non-NULL row offends.
    """
    grouped = df.groupBy(*[_c(g).alias(g) for g in group_by]) if group_by else df.groupBy()
    out = grouped.agg(F.min(_c(column)).alias("__lo"), F.max(_c(column)).alias("__hi"),
                      F.count(F.lit(1)).alias(count_name))
    return out.where(F.col("__lo") == F.col("__hi")).drop("__lo", "__hi")


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = (),
                 count_name: str = "rows") -> DataFrame:
    """Groups in which no row has a non-NULL value; ungrouped, an empty table offends."""
    if not group_by:
        present = df.where(_c(column).isNotNull()).limit(1)
        return present.agg(F.count(F.lit(1)).alias("__present")).where(
            F.col("__present") == 0).select(F.lit(0).cast("bigint").alias(count_name))
    out = df.groupBy(*[_c(g).alias(g) for g in group_by]).agg(
        F.count(_c(column)).alias("__present"), F.count(F.lit(1)).alias(count_name))
    return out.where(F.col("__present") == 0).drop("__present")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] = (), name: str = "not_null_proportion") -> DataFrame:
    """Groups whose share of non-NULL values lies outside ``[at_least, at_most]``."""
    grouped = df.groupBy(*[_c(g).alias(g) for g in group_by]) if group_by else df.groupBy()
    share = F.try_divide(F.count(_c(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    out = grouped.agg(share.alias(name))
    return out.where((F.col(name) < F.lit(at_least)) | (F.col(name) > F.lit(at_most)))


def unique_combination_of_columns(df: DataFrame, columns: Sequence[str],
                                  count_name: str = "rows") -> DataFrame:
    """One row per duplicated combination; NULLs compare equal."""
    return (df.groupBy(*[_c(c).alias(c) for c in columns]).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: str | Column | None = None,
                        to_condition: str | Column | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key, each side filtered first.

    A left anti join; Spark broadcasts the parent keys when their estimated
    size is under the broadcast threshold and sort-merges otherwise.
    Repeated child rows are all kept.
    """
    kids = _filtered(child, from_condition).where(_c(column).isNotNull())
    keys = _filtered(parent, to_condition).select(_c(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()).distinct()
    return kids.join(keys, kids[quote(column)] == keys["__parent_key"], "left_anti")


RANGE_ROWS = 100_000


def with_neighbours(df: DataFrame, partition_by: Sequence[str], order_cols: Sequence[str],
                    carry: Sequence[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add the previous and next row's ``carry`` values in order, and first/last flags.

    Adds ``__prev_<c>``, ``__next_<c>``, ``__is_first`` and ``__is_last``.
    With a partition this is a plain ``lag``/``lead`` window. Without one,
    a window over the whole table would run in one task, so the rows are
    sorted in parallel, whatever their type, and cut into ranges of
    ``range_rows``. Each range is windowed on its own, and the rows at its
    edges take their neighbours from a small table of each range's first and
    last rows. Ties in the order are broken by the carried columns.
    """
    order = [_c(c) for c in list(order_cols) + [c for c in carry if c not in order_cols]]
    rows, keys, after = df, [_c(p) for p in partition_by], order
    if not partition_by:
        rows = number_rows(df, *order, name="__at").withColumn("__range", F.expr(f"__at div {range_rows}"))
        keys, after = [F.col("__range")], [F.col("__at")]
    w = Window.partitionBy(*keys).orderBy(*after)
    packed = F.struct(*[_c(c).alias(c) for c in carry])
    out = rows.withColumn("__prev", F.lag(packed).over(w)).withColumn("__next", F.lead(packed).over(w))
    if not partition_by:
        by_range = Window.orderBy("__range")  # one row per range: a bounded, tiny window
        edges = rows.groupBy("__range").agg(F.min_by(packed, "__at").alias("__lo"), F.max_by(packed, "__at").alias("__hi"))
        edges = edges.select("__range", F.lag("__hi").over(by_range).alias("__before"),
                             F.lead("__lo").over(by_range).alias("__after"))
        out = (out.join(edges, "__range").withColumn("__prev", F.coalesce("__prev", "__before"))
               .withColumn("__next", F.coalesce("__next", "__after")).drop("__range", "__at", "__before", "__after"))
    for c in carry:
        out = out.withColumn(f"__prev_{c}", F.col("__prev")[c]).withColumn(f"__next_{c}", F.col("__next")[c])
    return (out.withColumn("__is_first", F.col("__prev").isNull()).withColumn("__is_last", F.col("__next").isNull())
            .drop("__prev", "__next"))


def sequential_values(df: DataFrame, column: str, interval: int | float = 1,
                      datepart: str | None = None, group_by: Sequence[str] = (),
                      order_by: str | None = None, previous_name: str | None = None,
                      range_rows: int = RANGE_ROWS) -> DataFrame:
    """Rows that are not the previous value plus ``interval`` (within each group).

    With ``datepart`` the step is that many calendar units. The first row of
    a group passes; gaps and repeats offend. Rows come back with the
    previous value in ``previous_<column>`` (or ``previous_name``). Without
    groups the neighbours come from ranges of sorted rows (see :func:`with_neighbours`).
    """
    prev_name = previous_name or f"previous_{column}"
    flagged = with_neighbours(df, group_by, [order_by or column], [column], range_rows)
    prev = F.col(f"__prev_{column}")
    if datepart is None:
        expected = prev + F.lit(interval)
    elif datepart.lower() == "day" and isinstance(interval, int):
        expected = F.date_add(prev, interval)
    elif datepart.lower() == "month" and isinstance(interval, int):
        expected = F.add_months(prev, interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev)
    out = flagged.withColumn(prev_name, prev).withColumn("__expected", expected)
    out = out.where(F.col("__expected").isNotNull() & (_c(column) != F.col("__expected")))
    return out.drop("__expected", f"__prev_{column}", f"__next_{column}", "__is_first", "__is_last")


def mutually_exclusive_ranges(df: DataFrame, lower_bound_column: str, upper_bound_column: str,
                              partition_by: Sequence[str] = (), gaps: str = "allowed",
                              zero_length_range_allowed: bool = False,
                              tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Ranges that are empty or run into the next range of their partition.

    In ``(lower, upper)`` order (then ``tie_breakers``), each row needs
    ``lower < upper`` (``<=`` with zero-length ranges allowed), and its
    upper bound against the next lower bound must be ``<=`` (gaps allowed),
    ``=`` (gaps not allowed) or ``<`` (gaps required). NULL bounds offend.
    The last row of a partition skips the second test. Only neighbours are
    compared, so no range self-join is needed. Adds ``lower_bound``,
    ``upper_bound``, ``next_lower_bound``, ``lower_ok`` and ``next_ok``.
    """
    cmp = {"allowed": lambda a, b: a <= b, "not_allowed": lambda a, b: a == b,
           "required": lambda a, b: a < b}
    if gaps not in cmp:
        raise ValueError(f"gaps must be one of {sorted(cmp)}")
    order = [lower_bound_column, upper_bound_column, *tie_breakers]
    flagged = with_neighbours(df, partition_by, order, [lower_bound_column])
    lo, hi = F.col("lower_bound"), F.col("upper_bound")
    out = (flagged.withColumn("lower_bound", _c(lower_bound_column))
           .withColumn("upper_bound", _c(upper_bound_column))
           .withColumn("next_lower_bound", F.col(f"__next_{lower_bound_column}"))
           .drop(f"__prev_{lower_bound_column}", f"__next_{lower_bound_column}", "__is_first"))
    lower_ok = F.coalesce((lo <= hi) if zero_length_range_allowed else (lo < hi), F.lit(False))
    next_ok = F.when(hi.isNull(), F.lit(False)).when(F.col("__is_last"), F.lit(True)).otherwise(
        F.coalesce(cmp[gaps](hi, F.col("next_lower_bound")), F.lit(False)))
    out = out.withColumn("lower_ok", lower_ok).withColumn("next_ok", next_ok).drop("__is_last")
    return out.where(~F.col("lower_ok") | ~F.col("next_ok"))


def _grouped_counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    grouped = df.groupBy(*[_c(g).alias(g) for g in group_by]) if group_by else df.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias(name))


def _align_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str], a_name: str, b_name: str,
                  a_keys: Sequence[str] | None, b_keys: Sequence[str] | None, strict: bool) -> DataFrame:
    ca = _grouped_counts(a, group_by, a_name)
    cb = _grouped_counts(b, group_by, b_name)
    if not group_by:
        # Two one-row totals, paired on a constant key.
        return ca.withColumn("__one", F.lit(1)).join(cb.withColumn("__one", F.lit(1)), "__one").drop("__one")
    a_keys = list(a_keys or [f"{g}_a" for g in group_by])
    b_keys = list(b_keys or [f"{g}_b" for g in group_by])
    ca = ca.select(*[F.col(quote(g)).alias(k) for g, k in zip(group_by, a_keys)], a_name)
    cb = cb.select(*[F.col(quote(g)).alias(k) for g, k in zip(group_by, b_keys)], b_name)
    cond = None
    for ka, kb in zip(a_keys, b_keys):
        eq = ca[ka].eqNullSafe(cb[kb]) if strict else ca[ka] == cb[kb]
        cond = eq if cond is None else cond & eq
    return ca.join(cb, cond, "full")


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                   a_keys: Sequence[str] | None = None, b_keys: Sequence[str] | None = None,
                   strict: bool = False) -> DataFrame:
    """Per-group row counts of two tables side by side with their difference.

    One row per group found on either side: the group keys of each side
    (NULL on the side lacking it), ``count_a``, ``count_b`` and
    ``diff_count = |count_a - count_b|``, NULL when a side is missing. The
    failure number is the sum of ``diff_count`` with NULL as 0. With
    ``strict`` keys join NULL-safely and a missing side counts as 0 rows.
    """
    j = _align_counts(a, b, group_by, "count_a", "count_b", a_keys, b_keys, strict)
    if strict:
        j = j.withColumn("count_a", F.coalesce("count_a", F.lit(0))).withColumn(
            "count_b", F.coalesce("count_b", F.lit(0)))
    return j.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                    a_keys: Sequence[str] | None = None, b_keys: Sequence[str] | None = None,
                    strict: bool = False) -> DataFrame:
    """Per-group check that ``a`` has strictly fewer rows than ``b``.

    ``row_count_delta`` is the excess of ``a`` over ``b`` when greater, 1
    when equal, 0 when smaller and NULL when a side is missing. The failure
    number is the sum of deltas with NULL as 0.
    """
    j = _align_counts(a, b, group_by, "count_our_model", "count_comparison_model",
                      a_keys, b_keys, strict)
    if strict:
        j = j.withColumn("count_our_model", F.coalesce("count_our_model", F.lit(0))).withColumn(
            "count_comparison_model", F.coalesce("count_comparison_model", F.lit(0)))
    ours, theirs = F.col("count_our_model"), F.col("count_comparison_model")
    delta = (F.when(ours > theirs, ours - theirs).when(ours == theirs, F.lit(1))
             .when(ours < theirs, F.lit(0)))
    return j.withColumn("row_count_delta", delta.cast("bigint"))


def diff_failures(tag: str = "which_diff") -> Column:
    """Failure number of :func:`equality`: its rows plus the imbalance between the two sides."""
    side = F.col(tag)
    return F.count(F.lit(1)) + F.abs(F.count_if(side == "a_minus_b") - F.count_if(side == "b_minus_a"))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] | None = None, precision: int | None = None) -> DataFrame:
    """Table diff: distinct rows on one side only, tagged ``a_minus_b`` / ``b_minus_a``.

    Set semantics (repeats ignored, NULL equal to NULL). ``precision``
    rounds numeric columns first. Without ``compare_columns`` both tables
    must have the same column names (case-insensitive).
    """
    if compare_columns and exclude_columns:
        raise ValueError("give either compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        names_a = [c.lower() for c in a.columns]
        names_b = [c.lower() for c in b.columns]
        if sorted(names_a) != sorted(names_b):
            raise ValueError("the two tables have different columns; pass compare_columns")
        drop = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in drop]

    def prep(df: DataFrame) -> DataFrame:
        lookup = {c.lower(): c for c in df.columns}
        out = []
        for c in cols:
            col = F.col(quote(lookup[c.lower()]))
            dtype = df.schema[lookup[c.lower()]].dataType.typeName()
            if precision is not None and dtype in ("double", "float", "decimal"):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(out)

    return tagged_difference(prep(a), prep(b), cols)


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                         value_name: str = "value", count_name: str = "num_rows") -> DataFrame:
    """``(value, num_rows)`` pairs of one frequency table missing from the other.

    Both directions together, without a side tag; NULL is a value.
    """
    fa = a.groupBy(_c(column).alias(value_name)).agg(F.count(F.lit(1)).alias(count_name))
    fb = b.groupBy(_c(field).alias(value_name)).agg(F.count(F.lit(1)).alias(count_name))
    return tagged_difference(fa, fb, [value_name, count_name], tag_column=None)


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of: dt.datetime,
            ignore_time_component: bool = False, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus the interval.

    Returns ``most_recent`` and ``threshold``; a group whose newest value is
    NULL, and an empty table, pass. With ``ignore_time_component`` both
    sides are compared as dates.
    """
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), ntz_literal(as_of)).cast("timestamp_ntz")
    grouped = df.groupBy(*[_c(g).alias(g) for g in group_by]) if group_by else df.groupBy()
    out = grouped.agg(F.max(_c(field)).alias("most_recent")).withColumn("threshold", threshold)
    if ignore_time_component:
        return out.where(F.to_date("most_recent") < F.to_date("threshold"))
    return out.where(F.col("most_recent") < F.col("threshold"))


def source_freshness(df: DataFrame, loaded_at: str, as_of: dt.datetime,
                     warn_after_hours: float = 24, error_after_hours: float = 48) -> DataFrame:
    """One row grading the age of the newest load: pass, warn or error.

    ``age_seconds`` is ``as_of - newest`` in whole seconds; the grade goes by
    the exact age. It is ``error`` beyond the error limit, ``warn`` beyond the warn limit, else
    ``pass``; exactly at a limit gives the milder grade. An empty table is
    an error.
    """
    newest = F.max(_c(loaded_at)).alias("newest_load")
    one = df.agg(newest)
    micros = (F.unix_micros(ntz_literal(as_of).cast("timestamp"))
              - F.unix_micros(F.col("newest_load").cast("timestamp")))
    # Whole seconds, the fraction dropped toward zero.
    age = ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")
    one = one.withColumn("age_seconds", age)
    status = (F.when(F.col("newest_load").isNull(), F.lit("error"))
              .when(micros > F.lit(int(error_after_hours * 3_600_000_000)), F.lit("error"))
              .when(micros > F.lit(int(warn_after_hours * 3_600_000_000)), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return one.withColumn("status", status)


def recent_load(df: DataFrame, loaded_at: str, as_of: dt.datetime, window_hours: float = 1) -> DataFrame:
    """One row: all rows, rows stamped at or after ``as_of`` minus the window, and a pass flag."""
    since = ntz_literal(as_of - dt.timedelta(hours=window_hours))
    one = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(_c(loaded_at) >= since).alias("recent_rows"))
    return one.withColumn("passed", F.col("recent_rows") > 0)


def assert_equal(df: DataFrame, actual: str, expected: str, null_safe: bool = True) -> DataFrame:
    """Rows where two columns differ; NULL-safe by default (NULL vs value differs)."""
    if null_safe:
        return df.where(~_c(actual).eqNullSafe(_c(expected)))
    return df.where(_c(actual) != _c(expected))
