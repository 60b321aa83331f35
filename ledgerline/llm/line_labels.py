"""Mark each line as content or boilerplate, and keep documents that are mostly content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.logistic import fit_logistic
from ledgerline.llm.text_measures import Measures
from ledgerline.llm.training_rows import labelled_sample
from ledgerline.llm.words import Words, text_slices

MOST_PER_LABEL = 1000
CONTENT_SHARE = 0.5
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def line_rows(measures: Measures) -> np.ndarray:
    """What the line model sees of each line."""
    return np.column_stack([measures.features(measures.line_starts, measures.line_ends),
                            measures.repeated_line])


def _neighbour_labels(signs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the labels, +1 or -1, of the lines before and after in the same text."""
    starts = np.zeros(len(signs) + 1, dtype=bool)
    starts[first] = True
    before = np.where(starts[:-1], 0, np.append(0, signs[:-1]))
    after = np.where(starts[1:], 0, np.append(signs[1:], 0))
    return before + after


class LineModel:
    """A linear-chain conditional random field with the labels content and boilerplate.

    Documents marked good teach content. In those marked bad, only lines that a first
    model without neighbours finds unlike content teach boilerplate. Line weights and
    the bond between neighbours are then fitted to each label given its neighbours.
    """

    def __init__(self, rows: np.ndarray, good: np.ndarray, first: np.ndarray) -> None:
        self.centre, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        rows = (rows - self.centre) / self.spread
        alone = fit_logistic(rows, good[:, None].astype(float))
        content = good | (rows @ alone[:-1, 0] + alone[-1, 0] > 0)
        near = _neighbour_labels(np.where(content, 1, -1), first)
        weights = fit_logistic(np.column_stack([rows, near]), content[:, None].astype(float))[:, 0]
        self.weights, self.bond, self.base = weights[:-2], max(weights[-2], 0.0), weights[-1]

    def content_lines(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels of each text's lines together, by Viterbi decoding.

        All texts advance line by line side by side, the longest first.
        """
        gains = (rows - self.centre) / self.spread @ self.weights + self.base
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        from_content = np.ones((len(gains), 2), dtype=bool)
        best = np.zeros((len(starts), 2))
        active = [int(np.searchsorted(-sizes, -step, side="left")) for step in range(sizes.max(initial=0))]
        for step, texts in enumerate(active):
            at = starts[:texts] + step
            if step:
                poor, rich = best[:texts, 0].copy(), best[:texts, 1].copy()
                from_content[at, 0], from_content[at, 1] = rich > poor + self.bond, rich + self.bond > poor
                best[:texts, 0] = np.maximum(poor + self.bond, rich)
                best[:texts, 1] = np.maximum(poor, rich + self.bond)
            best[:texts, 1] += gains[at]
        content = np.zeros(len(gains), dtype=bool)
        label = best[:, 1] >= best[:, 0]
        for step in reversed(range(len(active))):
            going = np.flatnonzero(sizes > step)
            at = starts[going] + step
            content[at] = label[going]
            label[going] = from_content[at, label[going].astype(int)]
        return content


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Measures]]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            own = batch.slice(start, stop - start)
            yield own, Measures(Words(own.column("text")))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for own, measures in _measured(batches):
        rows, first = line_rows(measures), measures.first_line
        yield pa.record_batch([own.column("label"), pa.array(
            [rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())], ["label", "rows"])


def fit_line_model(docs: DataFrame, labels: DataFrame, most_per_label: int = MOST_PER_LABEL) -> LineModel | None:
    """Learn from at most about ``most_per_label`` documents of each ``quality``; None without labels."""
    known = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.max((F.col("quality") > 0).cast("int")).alias("label")))
    sample = (docs.select("doc_id", "text").join(F.broadcast(labelled_sample(known, "label", most_per_label)), "doc_id")
              .select("text", "label").mapInArrow(_described, "label int, rows binary").toArrow())
    width = line_rows(Measures(Words(pa.array([""])))).shape[1]
    lines = [np.frombuffer(rows).reshape(-1, width) for rows in sample["rows"].to_pylist()]
    sizes = np.array([len(rows) for rows in lines], dtype=np.int64)
    if not sizes.sum():
        return None
    good = np.repeat(np.asarray(sample["label"]) == 1, sizes)
    return LineModel(np.concatenate(lines), good, np.concatenate(([0], np.cumsum(sizes))))


def line_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Judge each document by its lines.

    Reads ``doc_id`` and ``text``. Returns, per row, ``doc_id``; the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` (fewer
    than ``FEWEST_WORDS`` words, or over ``MOST_REPEATED_PERCENT`` percent of them in
    repeated runs of five); ``content_share``, the share of the bytes of lines with words
    that are content lines; and ``kept``: base not failed and a share of at least
    ``CONTENT_SHARE``.

    A null or empty text has no words and fails. Without a model, all lines are
    content. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, measures in _measured(batches):
            counts = measures.per_text()
            sizes = measures.line_ends - measures.line_starts
            content = (shared.value.content_lines(line_rows(measures), measures.first_line)
                       if shared.value else np.ones(len(sizes), dtype=bool))
            total = np.concatenate(([0], np.cumsum(sizes)))[measures.first_line]
            good = np.concatenate(([0], np.cumsum(sizes * content)))[measures.first_line]
            share = np.diff(good) / np.maximum(np.diff(total), 1)
            yield pa.record_batch([own.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in counts.values()),
                                   pa.array(share)], ["doc_id", *counts, "content_share"])

    failed = (F.col("n_words") < FEWEST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return (docs.select("doc_id", "text")
            .mapInArrow(judged, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                "n_repeat_words long, content_share double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE)))


def document_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on all documents, by a line model learnt from the ``labels`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return line_quality(docs, fit_line_model(docs, spark.read.parquet(f"{tables}/labels.parquet")))
