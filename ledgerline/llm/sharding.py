"""Put documents into weighted shards of racks and regions by hashing their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_within

Layout = list[list[list[float]]]


def even_layout(regions: int, racks: int, shards: int) -> Layout:
    """A tree of equal shards: regions of racks of shard weights."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_new_shard(layout: Layout, weight: float = 1.0) -> Layout:
    """The layout with one more shard, in a region of its own.

    No weight of the old tree changes, so documents move into the new shard and
    nowhere else.
    """
    return [*layout, [[weight]]]


def _draw(key: str, path: Column, weights: Column) -> Column:
    """The child, from 0, that wins the weighted draw among a node's children.

    Each child draws an exponential time at the rate of its weight and the first one
    wins. A draw depends on the key and the child's place in the tree alone, so a
    changed weight moves keys only from or to that child. A weight of 0 never wins.
    """
    def time(weight: Column, child: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, path, child), 11) + 0.5) / float(1 << 53)
        return F.struct(F.when(weight > 0, -F.log(chance) / weight).otherwise(float("inf")).alias("time"),
                        child.alias("child"))

    return F.array_min(F.transform(weights, time))["child"]


def _nested(values: list | float) -> Column:
    return F.array(*map(_nested, values)) if isinstance(values, list) else F.lit(values)


def with_shard(df: DataFrame, key: str, layout: Layout, name: str = "shard") -> DataFrame:
    """Add the shard, numbered from 0 along the tree, that each row's ``key`` belongs to.

    Descends region, rack and shard with one draw each. A null key is a key like others.
    """
    first, number = [], 0
    for region in layout:
        first.append([])
        for rack in region:
            first[-1].append(number)
            number += len(rack)
    racks = [[float(sum(rack)) for rack in region] for region in layout]
    region, rack = F.col("_region"), F.col("_rack")
    return (df.withColumn("_region", _draw(key, F.lit("region"), _nested([float(sum(x)) for x in racks])))
            .withColumn("_rack", _draw(key, region, F.get(_nested(racks), region)))
            .withColumn(name, F.get(F.get(_nested(first), region), rack)
                        + _draw(key, F.struct(region, rack), F.get(F.get(_nested(layout), region), rack)))
            .drop("_region", "_rack"))


def shard_plan(docs: DataFrame, layout: Layout) -> DataFrame:
    """Where each document goes: its shard, its slot there, and its shard once one more is added.

    Reads ``doc_id`` and ``text``. Returns, per row, ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus 8), ``text_crc32``, ``law`` (``key``: the id and the layout decide),
    ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``.

    A null text counts as empty. Rows that repeat an id share a shard but not a slot;
    a null id is an id like others. Other columns are ignored.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(content) + 8).cast("long").alias("size"),
                        F.crc32(content.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = with_shard(with_shard(sized, "doc_id", layout), "doc_id", with_new_shard(layout), "grown_shard")
    return (number_within(placed.checkpoint(), ["shard"], ["doc_id", "text_crc32", "size"], name="slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, path: str, layout: Layout) -> None:
    """Write all columns of the documents into one folder per shard."""
    (with_shard(docs, "doc_id", layout).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents over 24 shards: 2 regions of 3 racks of 4 shards."""
    return shard_plan(spark.read.parquet(f"{tables}/documents.parquet"), even_layout(2, 3, 4))
