"""Score documents for quality with an additive model learnt from labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.additive_model import AdditiveModel
from ledgerline.llm.text_measures import Measures
from ledgerline.llm.training_rows import held_out, labelled_sample
from ledgerline.llm.words import Words, text_slices

MOST_PER_LABEL = 5000


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            own = batch.slice(start, stop - start)
            measures = Measures(Words(own.column("text")))
            bounds, counts = measures.words.bounds, measures.per_text()
            lines = np.maximum(np.diff(measures.first_line), 1)
            yield own, np.column_stack([measures.features(bounds[:-1], bounds[1:]),
                                        counts["n_dup_lines"] / lines, counts["n_words"] / lines])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for own, rows in _text_rows(batches):
        yield pa.record_batch([own.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "row"])


def quality_scores(docs: DataFrame, labels: DataFrame, most_per_label: int = MOST_PER_LABEL) -> DataFrame:
    """Score each document's text for quality.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``quality`` (1 good, 0 bad)
    of ``labels``. The model learns from at most about ``most_per_label`` documents of
    each label, never from ids that ``held_out`` marks, and sees only measures of the
    whole text. Returns, per row, ``doc_id``, ``held_out``, ``score`` (0 to 1, the chance of
    label 1) and ``predicted`` (1 from a score of 0.5).

    A null or empty text is scored as a text without words. Without any label, all
    score 0.5. Labels other than 0 and 1, and repeated labels that disagree, are
    taken as the greatest one above 0. Other columns are ignored.
    """
    known = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.max((F.col("quality") > 0).cast("int")).alias("label")))
    chosen = labelled_sample(known, "label", most_per_label)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
              .mapInArrow(_described, "label int, row array<double>").toArrow())
    if sample.num_rows:
        rows = np.array(sample["row"].to_pylist())
        model = AdditiveModel(rows, np.asarray(sample["label"], dtype=np.float64))
        score = model.score
    else:
        score = _undecided

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, rows in _text_rows(batches):
            yield pa.record_batch([own.column("doc_id"), pa.array(score(rows))], ["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def _undecided(rows: np.ndarray) -> np.ndarray:
    return np.full(len(rows), 0.5)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, learnt from the ``labels`` table."""
    return quality_scores(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/labels.parquet"))
