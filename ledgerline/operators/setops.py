"""Set operations with NULL-equal row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.reshape import quote


def tagged_difference(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
                      tag_column: str | None = "which_diff",
                      a_tag: str = "a_minus_b", b_tag: str = "b_minus_a") -> DataFrame:
    """Distinct rows found on one side only, optionally tagged by side.

    Equivalent to ``(a EXCEPT b) UNION ALL (b EXCEPT a)`` with NULL equal to
    NULL, but planned as one union and one grouped aggregate over all
    columns, so each side is scanned once and shuffled once, with a map-side
    partial step that collapses repeats before the shuffle.
    """
    cols = list(columns) if columns is not None else list(a.columns)
    sel = [F.col(quote(c)) for c in cols]
    tagged = (a.select(*sel, F.lit(1).alias("__in_a"), F.lit(0).alias("__in_b"))
              .unionByName(b.select(*sel, F.lit(0).alias("__in_a"), F.lit(1).alias("__in_b"))))
    sides = tagged.groupBy(*sel).agg(F.max("__in_a").alias("__in_a"), F.max("__in_b").alias("__in_b"))
    one_side = sides.where(F.col("__in_a") != F.col("__in_b"))
    if tag_column is None:
        return one_side.select(*sel)
    tag = F.when(F.col("__in_a") == 1, F.lit(a_tag)).otherwise(F.lit(b_tag)).alias(tag_column)
    return one_side.select(tag, *sel)
