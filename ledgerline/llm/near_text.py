"""Groups of documents whose word shingles largely agree."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.compact import compact
from ledgerline.llm.components import components
from ledgerline.llm.minhash import band_keys, signature
from ledgerline.llm.words import Words, distinct_per_text, text_slices

BROADCAST_ROWS = 500_000
PARITY_WORDS = 16


def _lists(values: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), flat)


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start, stop in text_slices(texts):
            words = Words(texts.slice(start, stop - start), fold_case=True)
            yield ids.slice(start, stop - start), distinct_per_text(*words.shingles(size))


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, size):
        signatures = [signature(x) if len(x) else None for x in sets]
        keys = [band_keys(x[None])[0] if x is not None else np.zeros(0, np.uint64) for x in signatures]
        yield pa.record_batch([
            ids, pa.array([len(x) for x in sets], pa.int64()),
            pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
            _lists(keys)], ["doc", "n_shingles", "same", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, size):
        yield pa.record_batch([ids, _lists(sets), _lists([_parity(x) for x in sets])], ["doc", "shingles", "parity"])


def _parity(hashes: np.ndarray) -> np.ndarray:
    """One bit for each slot of a small table: whether an odd number of the hashes falls there."""
    bits = PARITY_WORDS * 64
    counts = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _may_be_alike(percent: int) -> Column:
    """False only for pairs whose sets surely overlap too little.

    Each parity bit in which two sets differ takes a shingle of its own that only one
    of them has, and sets alike by ``percent`` have few such shingles for their sizes.
    """
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("hub.parity")[k])) for k in range(PARITY_WORDS))
    return differing * (100 + percent) <= (F.col("total") + F.col("hub.total")) * (100 - percent)


def _light(rows: DataFrame, count: int) -> DataFrame:
    """Have a few ids or pairs of ids sent to all tasks, so that sets needn't move to them."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets overlap by at least ``percent`` of their union."""
    count = pairs.count()
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - common
    hubs = (sets.join(_light(pairs.select(F.col("hub").alias("doc")).distinct(), count), "doc", "left_semi")
            .select(F.col("doc").alias("hub"), F.col("shingles").alias("hub_shingles")))
    return (sets.select("doc", "shingles").join(_light(pairs, count), "doc").join(hubs, "hub")
            .where(common * 100 >= union * percent).select("doc", "hub"))


def near_text_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by nearly equal texts.

    Reads ``doc_id`` and ``text``. A document's set holds its distinct runs of
    ``shingle_words`` words, lower-cased in A-Z. Two documents are linked if their
    sets share ``percent`` of their union. Returns, per row, ``doc_id``,
    ``n_shingles`` (size of the set), ``component_id`` (least id reachable over
    links, its own included) and ``kept`` (true for that least id).

    Documents with equal sets are one class from the start. One-permutation
    MinHash signatures put classes into buckets, whose members are compared on the
    whole sets, in turns. First each bucket's members are compared with one hub, the
    member whose other buckets are fullest, which is the text that its near copies
    stem from. Linked members need no further comparison. In the buckets that still
    hold several groups, members outside the largest one are then the hubs, up to sixteen
    times as many in each turn. A hub leaves its bucket after its turn, so that no two
    members of different groups stay uncompared. From the second turn on, a table of
    parity bits per text rules out most pairs before their sets are brought together.

    A text that is null or has no word has an empty set and is linked with
    nothing, and so is a row without id. Rows that repeat an id are one document,
    linked by any of their texts. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    prints = texts.mapInArrow(
        partial(_fingerprints, size=shingle_words),
        "doc long, n_shingles long, same binary, keys array<long>").checkpoint()
    classes = (prints.where("doc is not null and n_shingles > 0").groupBy("same")
               .agg(F.min("doc").alias("first"), F.min_by("keys", "doc").alias("keys"),
                    F.first("n_shingles").alias("n")))
    rows = classes.select(F.col("first").alias("doc"), "n", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = compact(rows.join(shared, "key"))
    fullness = compact(shared.groupBy("doc").agg(F.sum("members").alias("rank")))
    sets = (texts.join(_light(fullness.select("doc"), fullness.count()), "doc", "left_semi")
            .mapInArrow(partial(_sets, size=shingle_words), "doc long, shingles array<long>, parity array<long>")
            .checkpoint())

    parities = compact(sets.select("doc", "parity", F.size("shingles").alias("total")))

    links, turn = None, 0
    placed = fullness.withColumn("component", F.col("doc"))
    while True:
        members = (shared.select("doc", "n", "key").join(placed, "doc")
                   .withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(16 ** turn))))
        mixed = (members.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key")
                 .agg(F.count("*").alias("components"), F.max(F.struct("size", "component")).alias("top"))
                 .where("components > 1").select("key", F.col("top.component").alias("top")))
        members = members.join(mixed, "key")
        likely, details = F.lit(True), []
        if links is not None:
            members = members.join(parities, "doc")
            likely, details = _may_be_alike(percent), ["total", "parity"]
        members = compact(members)
        if links is not None and members.isEmpty():
            break
        hubs = ((members if links is None else members.where("component != top")).groupBy("key", "part")
                .agg(F.max(F.struct("rank", "doc", "component", "n", *details)).alias("hub")).drop("part"))
        pairs = compact(members.join(hubs, "key")
                        .where((F.col("component") != F.col("hub.component"))
                               & (F.least("n", "hub.n") * 100 >= F.greatest("n", "hub.n") * percent) & likely)
                        .select("doc", F.col("hub.doc").alias("hub")).distinct())
        found = compact(_alike(pairs, sets, percent))
        shared = members.select("doc", "n", "key").join(hubs.select("key", F.col("hub.doc").alias("doc")), ["key", "doc"], "left_anti")
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
            placed = compact(fullness.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                             .withColumn("component", F.coalesce("component", "doc")))
        turn += 1

    sound = prints.where("doc is not null and n_shingles > 0").select("doc", "same")
    repeated = sound.groupBy("doc").agg((F.min("same") != F.max("same")).alias("several")).where("several").select("doc")
    own = compact(sound.join(repeated, "doc").join(classes.select("same", F.col("first").alias("hub")), "same")
                  .where("doc != hub").select("doc", "hub").distinct())
    if not own.isEmpty():
        groups = components(links.union(own))

    firsts = classes.select("same", "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    firsts = firsts.select("same", F.coalesce("component", "first").alias("component_id"))
    linked = F.when(F.col("doc").isNotNull() & (F.col("n_shingles") > 0), F.col("same"))
    return (prints.select("doc", "n_shingles", linked.alias("same")).join(firsts, "same", "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles",
                    F.coalesce("component_id", "doc").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents, by pairs of neighbouring words."""
    return near_text_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)
