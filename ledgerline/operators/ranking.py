"""Deduplication, ranking and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows
from ledgerline.operators.reshape import quote

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(quote(c)) if isinstance(c, str) else c


def deduplicate(df: DataFrame, partition_by: Sequence[ColumnLike],
                order_by: Sequence[Column]) -> DataFrame:
    """Keep the first whole row per key under ``order_by``.

    Keys and orderings may be expressions. Spark plans the
    ``row_number() = 1`` filter with a group limit on both sides of the
    shuffle, so each map task forwards at most one row per key. Ties are
    broken by the order given; add a unique column to make it total.
    """
    w = Window.partitionBy(*[_c(c) for c in partition_by]).orderBy(*order_by)
    rn = "__dedup_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the greatest by ``order``, then by the other columns.

    Implemented as ``max(struct(order..., rest...))`` per key, an aggregate
    with a map-side partial step, so a hot key is reduced to one row per map
    task before the shuffle. NULL sorts lowest inside the struct, and the
    trailing columns make the choice total and reproducible, which lets
    batches be merged in any order (the result of the whole equals the
    result of merging the parts).
    """
    rest = [c for c in df.columns if c not in set(keys) | set(order)]
    packed = F.struct(*[F.col(quote(c)) for c in list(order) + rest]).alias("__best")
    best = df.groupBy(*[F.col(quote(k)) for k in keys]).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(quote(c)) if c in keys else F.col(f"__best.{quote(c)}").alias(c)
                         for c in df.columns])


def rank_columns(df: DataFrame, partition_by: Sequence[str], order_col: str,
                 ranks: dict[str, bool]) -> DataFrame:
    """Add SQL ``RANK()`` columns over one partitioning, as BIGINT.

    ``ranks`` maps an output name to ``True`` for descending order. Ties
    share a rank and leave gaps. Rows with a NULL ordering value should be
    filtered out first by the caller, as NULL would otherwise take a rank.
    """
    out = df
    for name, descending in ranks.items():
        order = F.col(quote(order_col)).desc() if descending else F.col(quote(order_col)).asc()
        w = Window.partitionBy(*[F.col(quote(c)) for c in partition_by]).orderBy(order)
        out = out.withColumn(name, F.rank().over(w).cast("bigint"))
    return out


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    k: int, rank_name: str | None = None) -> DataFrame:
    """Rows whose ``RANK()`` within their group is at most ``k``; ties can exceed k.

    Filtering on a single rank lets Spark insert a window group limit, so
    only the top rows of each group cross the shuffle.
    """
    name = rank_name or "__topk_rank"
    w = Window.partitionBy(*[F.col(quote(c)) for c in partition_by]).orderBy(*order_by)
    out = df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
    return out if rank_name else out.drop(name)


def column_values(df: DataFrame, column: str, order_by: Column | None = None,
                  max_records: int | None = None, where: str | Column | None = None,
                  count_name: str = "rows") -> DataFrame:
    """Distinct values of ``column`` with their row counts, NULL included.

    Ordered by ``order_by`` (default: count descending), ties broken by the
    value ascending with NULL first, and cut to ``max_records`` when given.
    The result stays a DataFrame, so nothing passes through the driver.
    """
    src = df.where(where) if where is not None else df
    counts = src.groupBy(F.col(quote(column)).alias(column)).agg(F.count(F.lit(1)).alias(count_name))
    order = [order_by if order_by is not None else F.col(count_name).desc(),
             F.col(quote(column)).asc_nulls_first()]
    out = counts.orderBy(*order)
    return out.limit(max_records) if max_records is not None else out


def ranked_values(df: DataFrame | None, column: str, default: Sequence[str] | None = None,
                  where: str | Column | None = None, name: str = "value") -> DataFrame:
    """Distinct values of a text column with their 1-based ``position``, most used first.

    Ties stand in order of the value, NULL first. ``df`` is None for a table that doesn't
    exist: the values are then those of ``default``, in its own order, as they are if no
    row matches. A missing table without a default is an error.
    """
    if df is None and default is None:
        raise ValueError(f"there is no table to take {column} from, and no default")
    if df is not None:
        counts = column_values(df, column, where=where)
        if default is None or not counts.isEmpty():
            ranked = number_rows(counts, F.desc("rows"), F.col(quote(column)).asc_nulls_first())
            return ranked.select((F.col("position") + 1).cast("int").alias("position"), F.col(quote(column)).alias(name))
        df = counts
    spark = SparkSession.active() if df is None else df.sparkSession
    values = F.array(*map(F.lit, default)).cast("array<string>")
    return spark.range(1).select(F.posexplode(values).alias("position", name)).withColumn("position", F.col("position") + 1)


def single_value(df: DataFrame, column: str | None = None, default=None,
                 name: str = "value") -> DataFrame:
    """A one-row DataFrame holding the first cell of ``df`` (or ``default`` when empty).

    A NULL cell stays NULL; ``found`` tells a missing row from a NULL value.
    The result has exactly one row, so attaching it to a table (see
    :func:`attach_single_value`) is a broadcast of a bounded size.
    """
    col = column or df.columns[0]
    first = df.select(F.col(quote(col)).alias(name)).limit(1)
    agg = first.agg(F.count(F.lit(1)).alias("__n"), F.first(name, ignorenulls=False).alias(name))
    value = F.when(F.col("__n") > 0, F.col(name)).otherwise(F.lit(default).cast(df.schema[col].dataType))
    return agg.select(value.alias(name), (F.col("__n") > 0).alias("found"))


def attach_single_value(df: DataFrame, scalar: DataFrame, name: str = "value") -> DataFrame:
    """Add the one-row ``scalar`` result as a column ``name`` on every row of ``df``."""
    one = scalar.select(F.col(quote(name)).alias(name)).limit(1).withColumn("__one", F.lit(1))
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one), "__one", "left").drop("__one")


def ranks_by_counting(df: DataFrame, partition_by: Sequence[str], order_col: str,
                      ranks: dict[str, bool], buckets: int = 64) -> DataFrame:
    """SQL ``RANK()`` columns computed by counting, so no group lands in one task.

    ``rank`` descending is 1 + the number of rows of the group with a
    strictly greater value, ascending 1 + those strictly smaller. The rows'
    values are first collapsed to ``(group, value, count)`` with a map-side
    partial aggregate, so ties never pile up. Each group's distinct values
    are then cut into ``buckets`` value ranges at approximate quantiles;
    equal values always share a bucket, so the counts stay exact whatever
    the quantile error. Within a bucket a window over its distinct values
    gives the count below each value, and a prefix sum over the (small)
    table of bucket totals adds the rows of lower buckets. The result joins
    back to the rows on ``(group, value)``. Rows whose value is NULL get NULL
    ranks. Output ranks are BIGINT.
    """
    g = [F.col(quote(c)) for c in partition_by]
    v = F.col(quote(order_col))
    keyed = df.where(v.isNotNull())
    counts = keyed.groupBy(*g, v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        splits = counts.groupBy(*g).agg(F.percentile_approx("__v", probs, 10_000).alias("__splits"))
        bucket = F.coalesce(F.size(F.filter("__splits", lambda s: s < F.col("__v"))), F.lit(0))
        located = counts.join(splits, list(partition_by)).withColumn("__b", bucket).drop("__splits")
    else:
        located = counts.withColumn("__b", F.lit(0))
    totals = located.groupBy(*g, "__b").agg(F.sum("__c").alias("__bc"))
    by_bucket = Window.partitionBy(*g).orderBy("__b")
    totals = (totals.withColumn("__below", F.coalesce(F.sum("__bc").over(
                  by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("__n", F.sum("__bc").over(Window.partitionBy(*g))))
    in_bucket = Window.partitionBy(*g, "__b").orderBy("__v")
    located = located.withColumn("__lt", F.coalesce(F.sum("__c").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = located.join(totals, list(partition_by) + ["__b"])
    less = F.col("__below") + F.col("__lt")
    greater = F.col("__n") - less - F.col("__c")
    cols = [(1 + (greater if descending else less)).cast("bigint").alias(name) for name, descending in ranks.items()]
    table = ranked.select(*g, F.col("__v").alias(order_col), *cols)
    return df.join(table, list(partition_by) + [order_col], "left")
