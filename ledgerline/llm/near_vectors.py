"""Groups of embeddings with nearly the same direction."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.cover_tree import Node, cover_tree, distances, farthest_first, near_rows

SAMPLE_ROWS = 8192
MOST_CELLS = 2048
BLOCK_VALUES = 1 << 19


def _is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def _unit(vectors: pa.ListArray) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _reach(least_cosine: float) -> float:
    """How far apart unit vectors of at least that cosine can be."""
    return float(np.sqrt(2 - 2 * least_cosine))


def _join_groups(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge the groups of linked rows in place; a group is named by its least row."""
    while True:
        low, high = np.minimum(group[one], group[other]), np.maximum(group[one], group[other])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def _linked_in_block_pair(least_cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Count links between two blocks, or inside one, and name each row's local group."""

    def linked(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by([("doc", "ascending"), ("key", "ascending")]).combine_chunks()
        docs, keys, copies, guest = (np.asarray(block_pair.column(x)) for x in ("doc", "key", "copies", "guest"))
        vectors = _unit(block_pair.column("embedding").chunk(0))
        hosts, guests = np.flatnonzero(~guest), np.flatnonzero(guest)
        links, group = np.zeros(len(docs), dtype=np.int64), np.arange(len(docs))
        reach = _reach(least_cosine)
        pair = block_pair.column("pair")[0].as_py()
        alone = (pair["host_cell"], pair["host_block"]) == (pair["guest_cell"], pair["guest_block"])
        trees = [cover_tree(vectors, reach, rows) for rows in ((hosts,) if alone else (hosts, guests)) if len(rows)]
        for near, far in near_rows(trees[0], trees[-1], reach) if alone or len(trees) == 2 else ():
            for at in range(0, len(near), 256):
                rows = near[at:at + 256]
                one, other = np.nonzero(vectors[rows] @ vectors[far].T >= least_cosine)
                one, other = rows[one], far[other]
                one, other = one[one != other], other[one != other]
                if not len(one):
                    continue
                np.add.at(links, one, copies[other])
                if not alone:
                    np.add.at(links, other, copies[one])
                _join_groups(group, one, other)
        found = links > 0
        return pa.table({"doc": docs[found], "key": keys[found], "links": links[found],
                         "near": docs[group[found]], "near_key": keys[group[found]]})

    return linked


def _placed(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put each vector into the cell with the nearest centre."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unit(batch.column("embedding"))
            cells = (vectors @ centres.T).argmax(axis=1)
            gaps = distances(vectors, centres[cells])
            yield pa.record_batch([*batch.columns, pa.array(cells), pa.array(gaps)],
                                  [*batch.schema.names, "cell", "gap"])

    return place


def _cover_all(node: Node, radii: dict[int, float]) -> None:
    """Widen the balls over the cells' centres until they cover all vectors of the cells."""
    if node.children:
        for child in node.children:
            _cover_all(child, radii)
        node.radius = max(float(np.linalg.norm(node.centre - x.centre)) + x.radius for x in node.children)
    else:
        node.radius = radii.get(int(node.rows[0]), 0.0)


def near_vector_groups(vectors: DataFrame, least_cosine: float = 0.95, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Group vectors linked by a cosine of at least ``least_cosine``, found exactly.

    Reads ``vec_id`` and ``embedding`` (an array of numbers). Returns, per row,
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (least id
    reachable over links, its own included) and ``kept`` (true for that least id).

    Equal vectors are compared once. Up to ``MOST_CELLS`` centres, picked farthest first
    from a sample, divide the space into cells of about ``block_values`` numbers; larger
    cells are dealt into several blocks. A cover tree over the centres, widened to the
    farthest vector of each cell, tells which cells can hold near vectors. Each pair of
    their blocks is searched by one task, which walks a cover tree of each block at once
    and returns a row per linked vector, not per pair.

    Vectors that are null or zero or hold null, NaN or infinity are linked with
    nothing, and so is a row without id. Shorter vectors count as filled up with
    zeros. Rows that repeat an id count as separate vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").alias("doc"), "embedding")
    usable = (F.col("doc").isNotNull() & F.forall("embedding", _is_finite)
              & F.exists("embedding", lambda x: x != 0))
    sound = rows.where(usable)
    length = sound.agg(F.max(F.size("embedding"))).first()[0] or 0
    zero = F.lit(0).cast(dict(vectors.dtypes)["embedding"][len("array<"):-1])
    filled = F.concat("embedding", F.array_repeat(zero, F.lit(length) - F.size("embedding")))
    classes = (sound.withColumn("embedding", filled).groupBy("embedding")
               .agg(F.min("doc").cast("long").alias("doc"), F.count("*").alias("copies"))
               .withColumn("key", F.monotonically_increasing_id()).checkpoint())

    sample = classes.orderBy(F.xxhash64("doc", "key"), "key").limit(SAMPLE_ROWS).select("embedding").toArrow()
    if not sample.num_rows:
        return rows.select(F.col("doc").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                           F.col("doc").alias("component_id"), F.lit(True).alias("kept"))
    block_rows = max(1, block_values // length)
    centres = farthest_first(_unit(sample.column("embedding").combine_chunks()),
                             min(MOST_CELLS, -(-classes.count() // block_rows)))
    placed = classes.mapInArrow(_placed(centres), classes.withColumns(
        {"cell": F.lit(0).cast("long"), "gap": F.lit(0.0)}).schema)
    cells = {row.cell: row for row in placed.groupBy("cell").agg(
        F.max("gap").alias("radius"), F.count("*").alias("rows")).collect()}
    tree = cover_tree(centres, 0.0, leaf_rows=1)
    _cover_all(tree, {cell: row.radius for cell, row in cells.items()})
    blocks = {cell: -(-row.rows // block_rows) for cell, row in cells.items()}
    met = {(int(min(a, b)), int(max(a, b))) for near, far in near_rows(tree, tree, _reach(least_cosine))
           for a in near for b in far if a in blocks and b in blocks}
    pairs = spark.createDataFrame([(a, b, blocks[a], blocks[b]) for a, b in sorted(met)],
                                  "host_cell long, guest_cell long, host_blocks long, guest_blocks long")
    pairs = (pairs.withColumn("host_block", F.explode(F.expr("sequence(0, host_blocks - 1)")))
             .withColumn("guest_block", F.explode(F.expr("sequence(0, guest_blocks - 1)")))
             .where("host_cell < guest_cell or host_block <= guest_block")
             .withColumn("pair", F.struct("host_cell", "host_block", "guest_cell", "guest_block")))
    counts = spark.createDataFrame(sorted(blocks.items()), "cell long, blocks long")
    dealt = (placed.join(F.broadcast(counts), "cell")
             .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
             .select("doc", "key", "copies", "embedding", "cell", "block"))
    meeting = dealt.join(pairs.select("pair", F.col("host_cell").alias("cell"), F.col("host_block").alias("block"),
                                      F.lit(False).alias("guest")), ["cell", "block"]).unionByName(
        dealt.join(pairs.where("host_cell < guest_cell or host_block < guest_block")
                   .select("pair", F.col("guest_cell").alias("cell"), F.col("guest_block").alias("block"),
                           F.lit(True).alias("guest")), ["cell", "block"]))
    found = (meeting.select("pair", "doc", "key", "copies", "embedding", "guest").groupBy("pair")
             .applyInArrow(_linked_in_block_pair(least_cosine),
                           "doc long, key long, links long, near long, near_key long").checkpoint())

    groups = components(found.select(F.struct("doc", "key").alias("one"),
                                     F.struct(F.col("near").alias("doc"), F.col("near_key").alias("key")).alias("other")))
    groups = groups.select(F.col("node.key").alias("key"), F.col("component.doc").alias("component"))
    totals = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (classes.join(totals, "key", "left").join(groups, "key", "left")
               .select(F.col("embedding").alias("filled"), F.coalesce("component", "doc").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.withColumn("filled", F.when(usable, filled)).join(classes, "filled", "left")
            .select(F.col("doc").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "doc").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, whatever their labels."""
    return near_vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
