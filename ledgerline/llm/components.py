"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.compact import compact


def _starred(links: DataFrame, outward: bool) -> DataFrame:
    """Tie each node's neighbours to the least node near it.

    Outward, the greater neighbours are tied; inward, the node itself and its
    lesser ones. Either way the links still connect the same nodes.
    """
    if outward:
        back = F.struct(F.col("low").alias("high"), F.col("high").alias("low"))
        links = links.select(F.inline(F.array(F.struct("high", "low"), back)))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    near = links.join(least, "high")
    if outward:
        near = (near.where("low > high")
                .select(F.col("low").alias("high"), F.least("least", "high").alias("low")))
    else:
        near = near.select(F.when(F.col("low") == F.col("least"), F.col("high"))
                           .otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
    return near.distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node (``node``) to the least node it can reach (``component``).

    ``links`` has two columns of node ids, in any order; links of a node with
    itself or with null are passed over. Nodes that are the least of their
    component, and nodes without links, aren't listed. Alternates outward and
    inward stars, stored between steps, until the links no longer change.
    """
    one, other = links.columns
    stars = compact(links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
                    .where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col("high") != F.col("low")))
                    .distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        stars = compact(_starred(_starred(stars, outward=True), outward=False))
