"""Bounded samples of labelled documents, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, most_per_label: int) -> DataFrame:
    """About ``most_per_label`` documents of each label, or all of a rarer one.

    Picks by a hash of ``doc_id``, the same ones on each run, among rows with a label
    that aren't held out.
    """
    known = docs.where(F.col(label).isNotNull() & ~held_out())
    shares = known.groupBy(label).agg((F.lit(float(most_per_label)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.join(shares, label).where(draw < F.col("_share")).drop("_share")
