"""Draw documents that resemble a target collection, by importance weights of their words.

Each word falls into one of ``BUCKETS`` buckets. A bucket's gain tells how much more
common it is in the target than in the documents, and a document weighs as much as its
words gain on average. Random noise of a Gumbel distribution on top of the weights makes
the highest scores a draw without replacement, with chances in proportion to the
exponential of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows

BUCKETS = 10_000
PIECE_BYTES = 1 << 20

# ASCII digits, small letters and all bytes from 0x80 on make up words; capitals are folded.
_PLAIN = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
               for byte in range(256))


def word_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The bucket of each word of a UTF-8 text, for about ``PIECE_BYTES`` of text at a time."""
    plain = text.translate(_PLAIN)
    start = 0
    while start < len(plain):
        space = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if space < 0 else space
        yield np.fromiter((crc32(word) % BUCKETS for word in plain[start:end].split()), dtype=np.int64)
        start = end


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all rows' ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for buckets in word_buckets(text):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "words"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in (texts.select("text").mapInArrow(count, "bucket long, words long")
                .groupBy("bucket").agg(F.sum("words").alias("words")).collect()):
        counts[row.bucket] = row.words
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target by that in the documents."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.astype(float).tolist(), target.astype(float).tolist(), strict=True)])


def weighted_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight`` (their mean gain, rounded down) per row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.zeros(batch.num_rows, dtype=np.int64)
            totals = np.zeros(batch.num_rows, dtype=np.int64)
            for row, text in enumerate(_texts(batch.column(1))):
                for buckets in word_buckets(text):
                    words[row] += len(buckets)
                    totals[row] += gains[buckets].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(totals // np.maximum(words, 1))],
                names=["doc_id", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Noise that depends on the seed and the id alone, in thousandths; a null id counts as empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(float(1 << 32)))))


def score_bracket(scored: DataFrame, wanted: int, total: int, slack: float = 0.002) -> tuple[int, int, int]:
    """Two scores with the ``wanted``-th highest between them, and the count of scores above both.

    A quantile sketch proposes the bracket. Exact counts of the scores outside it
    confirm it, or it is widened, in the end to all scores.
    """
    share = 1 - wanted / total
    while True:
        ends = [max(0.0, share - slack), min(1.0, share + slack)]
        low, high = scored.agg(F.percentile_approx("score", ends)).first()[0]
        above, below = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < wanted <= total - below:
            return low, high, above
        slack *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``fewest_words`` or more that resemble the target's texts.

    Reads ``doc_id`` and ``text`` of the documents and ``text`` of the target. Returns
    each document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1
    in order of score, then id; null if not drawn). Reruns with the same ``seed`` agree.

    A null or text without words has no features and weighs 0. Rows that repeat an id
    are documents of their own with the same noise; among equal scores and ids the
    higher weight comes first. A null id comes last. Other columns are ignored. Without
    a target, words that are rare in the documents gain.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = (weighted_documents(docs, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
              .checkpoint())
    fit = scored.where(F.col("n_features") >= fewest_words)
    total = fit.count()
    wanted = total * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if wanted == 0:
        return scored.select("*", unranked)
    low, high, above = score_bracket(fit, wanted, total)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("weight"), F.desc("n_features")]
    place = F.col("position") + 1
    first = number_rows(fit.where(F.col("score") > high), *order)
    between = number_rows(fit.where(F.col("score").between(low, high)), *order)
    columns = [F.col(name) for name in scored.columns]
    rest = scored.where((F.col("n_features") < fewest_words) | (F.col("score") < low))
    return (first.select(*columns, place.alias("rank"))
            .unionByName(between.select(*columns, F.when(place + above <= wanted, place + above).alias("rank")))
            .unionByName(rest.select(*columns, unranked)))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
