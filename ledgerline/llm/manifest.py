"""A manifest of hashes that proves which rows a dataset holds.

Each row is a leaf. The leaves of a source form a hash tree in order of their ids, and
the roots of all sources form one more tree, whose root stands for the whole dataset.
Trees are built from blocks of a few levels (see ``hash_tree``), each by one task; the
blocks' roots are the leaves of the next blocks, until each tree has a single root. So
no task ever holds more than one block of a tree, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hash_tree import FANOUT, NODE, Block, folded, levels_above, siblings
from ledgerline.operators.numbering import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 3
PATHS_AT_ONCE = 256

_BLOCKS = "tree long, block long, total long, leaves long, root binary, nodes binary"
_STEPS = "array<struct<place: int, family: binary>>"
_ARROW_STEPS = pa.list_(pa.struct([("place", pa.int32()), ("family", pa.binary())]))
_ARROW_PATHS = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("subroot", pa.binary()),
                          ("steps", _ARROW_STEPS)])


@dataclass
class Manifest:
    """The stored blocks of the sources' trees and of the tree above them, lowest first.

    ``root`` is the dataset's hash, None if it has no rows. Blocks are ``levels`` high.
    """

    root: str | None
    sources: list[DataFrame]
    dataset: list[DataFrame]
    levels: int


def row_hash(values: list[Column]) -> Column:
    """SHA-256 over the values: for each ``-`` if null, else its byte count, a colon and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def numbered_leaves(rows: DataFrame) -> DataFrame:
    """Add each row's ``tree`` (the number of its source), ``place`` and the tree's ``total`` of leaves.

    Sources stand in the order of their UTF-8 bytes, null first; the rows of one stand
    in the order of ``doc_id``, null last, and then of ``leaf``.
    """
    placed = number_rows(rows, F.asc_nulls_first("source"), F.asc_nulls_last("doc_id"), "leaf").checkpoint()
    sources = number_rows(placed.groupBy(F.col("source").alias("named"))
                          .agg(F.min("position").alias("first"), F.count("*").alias("total")), "first", name="tree")
    return (placed.join(sources, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("place", F.col("position") - F.col("first")).drop("position", "first", "named", "source"))


def _block_of(place: str, levels: int) -> Column:
    return F.expr(f"({place}) div {FANOUT**levels}")


def _build(levels: int):
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        tree, block, total = (group[name][0].as_py() for name in ("tree", "block", "total"))
        built = Block.build(group["hash"].to_pylist(), min(levels, levels_above(total)))
        values = [tree, block, total, built.leaves, built.nodes[0].tobytes(), built.nodes.tobytes()]
        return pa.table([[value] for value in values], ["tree", "block", "total", "leaves", "root", "nodes"])
    return build


def build_blocks(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """The blocks over ``leaves`` (``tree``, ``total``, ``place``, ``hash``), lowest first.

    Each entry of the list holds the blocks over the roots of the one before. In the
    last, every tree has one block, whose root is the tree's. A tree that is done
    earlier goes on as a block of one node.
    """
    stages = []
    while True:
        blocks = (leaves.withColumn("block", _block_of("place", levels))
                  .groupBy("tree", "block").applyInArrow(_build(levels), _BLOCKS).checkpoint())
        stages.append(blocks)
        if (blocks.agg(F.max("total")).first()[0] or 0) <= FANOUT**levels:
            return stages
        leaves = blocks.select("tree", (_block_of("total - 1", levels) + 1).alias("total"),
                               F.col("block").alias("place"), F.col("root").alias("hash"))


def build_manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash the numbered leaves (see ``numbered_leaves``) into the trees of a manifest."""
    sources = build_blocks(leaves.select("tree", "total", "place", F.col("leaf").cast("binary").alias("hash")), levels)
    roots = sources[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(sources[-1].count()).cast("long").alias("total"),
                               F.col("tree").alias("place"), F.col("root").alias("hash"))
    dataset = build_blocks(roots, levels)
    top = dataset[-1].first()
    return Manifest(bytes(top.root).decode() if top else None, sources, dataset, levels)


def _opened(row: dict, levels: int) -> tuple[Block, list[tuple[int, bytes]]]:
    """A block, and the path from its root to the root of the dataset."""
    block = Block(np.frombuffer(row["nodes"], dtype=NODE), row["leaves"], min(levels, levels_above(row["total"])))
    return block, [(step["place"], step["family"]) for step in row["steps"]]


def _paths_below(blocks: DataFrame, levels: int) -> DataFrame:
    """The path to the top from each leaf of the blocks, which have their own path in ``steps``."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block, above = _opened(row, levels)
                for first in range(0, block.leaves, PATHS_AT_ONCE):
                    yield pa.RecordBatch.from_pylist([
                        {"tree": row["tree"], "block": row["block"] * FANOUT**levels + leaf, "subroot": row["subroot"],
                         "steps": [{"place": place, "family": family} for place, family in block.path(leaf) + above]}
                        for leaf in range(first, min(first + PATHS_AT_ONCE, block.leaves))], _ARROW_PATHS)

    return blocks.mapInArrow(descend, f"tree long, block long, subroot binary, steps {_STEPS}")


def lowest_blocks_with_paths(manifest: Manifest) -> DataFrame:
    """The blocks over the rows, each with its source's ``subroot`` and its ``steps`` to the top."""
    keys = ["tree", "block"]
    blocks = (manifest.dataset[-1].withColumn("subroot", F.lit(None).cast("binary"))
              .withColumn("steps", F.array().cast(_STEPS)))
    for below in reversed(manifest.dataset[:-1]):
        blocks = below.join(_paths_below(blocks, manifest.levels), keys)
    roots = _paths_below(blocks, manifest.levels).select(F.col("block").alias("tree"), "steps")
    blocks = manifest.sources[-1].join(roots, "tree").withColumn("subroot", F.col("root"))
    for below in reversed(manifest.sources[:-1]):
        blocks = below.join(_paths_below(blocks, manifest.levels), keys)
    return blocks


def _prove(levels: int):
    def prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        stored = blocks.to_pylist()[0]
        block, above = _opened(stored, levels)
        proofs, roots, run = [], [], -1
        for place, found in zip(rows["place"].to_pylist(), rows["found"].to_pylist(), strict=True):
            leaf = place % FANOUT**levels
            if leaf // FANOUT != run:
                run = leaf // FANOUT
                shared = above if block.height == 0 else block.path(leaf, 1) + above
                beside = siblings(shared)
            own = block.path(leaf)[:1]
            proofs.append(sha256(siblings(own) + beside).hexdigest())
            roots.append(folded(found.encode(), own + shared).decode())
        return (rows.select(["doc_id", "leaf"])
                .append_column("subroot", pa.array([stored["subroot"].decode()] * len(proofs), pa.string()))
                .append_column("proof_sha256", pa.array(proofs, pa.string()))
                .append_column("folded_root", pa.array(roots, pa.string())))
    return prove


def prove_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Fold the hash ``found`` for each numbered leaf up to the root, by the siblings in the manifest."""
    keys = ["tree", "block"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    dealt = rows.select("tree", _block_of("place", manifest.levels).alias("block"), "place", "doc_id", "leaf", "found")
    return dealt.groupBy(*keys).cogroup(lowest_blocks_with_paths(manifest).groupBy(*keys)).applyInArrow(
        _prove(manifest.levels),
        f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")


def verify_copy(docs: DataFrame, found_text: str = "found_text", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts of a copy against it.

    Reads the columns ``FIELDS``, which make up a row's hash, and ``found_text``, the
    text that the copy holds for the row. Returns per row ``doc_id``, ``leaf``, the
    ``subroot`` of its source, the dataset's ``root``, ``proof_sha256`` (a hash of all
    siblings on the way up), ``folded_root`` (what the copy's row leads to) and ``verified``.

    Null and empty values have different hashes; a null source is a source of its own.
    Rows that repeat an id, or are equal in all fields, are leaves of their own. Other
    columns are ignored. A copy that differs in any byte of a text isn't verified.
    """
    others = [F.col(name) for name in FIELDS[:-1]]
    hashed = docs.select("doc_id", "source", row_hash([*others, F.col("text")]).alias("leaf"),
                         row_hash([*others, F.col(found_text)]).alias("found")).checkpoint()
    leaves = numbered_leaves(hashed).checkpoint()
    manifest = build_manifest(leaves, levels)
    root = F.lit(manifest.root).cast("string")
    return (prove_rows(manifest, leaves)
            .select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
