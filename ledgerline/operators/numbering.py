"""Gapless row numbers without bringing all rows, or all rows of a group, into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096


def number_rows(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add the row's place, from 0, in the given order over all rows.

    The sorted rows are stored once; only the row count of each of their
    partitions is then summed up in a single task.
    """
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_at", "_before"))


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str = "position") -> DataFrame:
    """Add a gapless number from 0 within each group of ``keys``, which must not be null.

    A group is dealt into up to ``BLOCKS`` blocks by a hash of ``order``. Rows are
    numbered inside their block and the blocks' sizes are summed up, so the number
    depends on the group's rows alone but doesn't follow ``order`` across blocks.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS)))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*keys, "_block").agg(F.count("*").alias("_rows"))
              .select(*keys, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(before, [*keys, "_block"])
            .withColumn(name, F.col("_before") + F.col("_inside") - 1)
            .drop("_block", "_inside", "_before"))
