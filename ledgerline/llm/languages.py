"""Tell a text's language with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.logistic import fit_logistic
from ledgerline.llm.training_rows import held_out, labelled_sample
from ledgerline.llm.words import Words, text_slices

BUCKETS = 2048
MOST_PER_LANGUAGE = 500
AMBIGUOUS = 0.6
UNKNOWN = "und"
ADDED_COLUMNS = ("lang_pred", "score", "ambiguous")

_LETTER = regex.compile(r"\p{L}")
_LETTER_BYTES = np.full(256, 0x20, dtype=np.int64)
_LETTER_BYTES[0x80:] = np.arange(0x80, 0x100)
_LETTER_BYTES[97:123] = _LETTER_BYTES[65:91] = np.arange(97, 123)


def trigram_rows(texts: pa.Array) -> np.ndarray:
    """Each text's letter trigrams, counted in ``BUCKETS`` hashed buckets, as a unit vector."""
    words = Words(texts)
    data = _LETTER_BYTES[np.concatenate((words.data, np.zeros(2, np.uint8)))]
    grams = ((data[:-2] * 961 + data[1:-1]) * 961 + data[2:]) * 0x9E3779B1 >> 16 & (BUCKETS - 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    blank = (data[:-2] == 0x20) & (data[1:-1] == 0x20)
    counts = np.bincount((owner * BUCKETS + grams)[~blank], minlength=len(texts) * BUCKETS)
    rows = np.sqrt(counts.reshape(len(texts), BUCKETS))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; any two rows differ in many places.

    Up to 7 languages get every way to split them in two. More get the best of some
    random codes of about ten bits per doubling of their number.
    """
    if languages < 8:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.array([(splits >> k & 1) * 2 - 1 for k in range(languages)]).reshape(languages, -1)
    random = np.random.default_rng(languages)
    bits = int(np.ceil(10 * np.log2(languages)))
    codes = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(codes, key=lambda code: -(code @ code.T - np.eye(languages) * bits * 2).max())


class LanguageModel:
    """One binary classifier per bit of the languages' codewords."""

    def __init__(self, languages: list[str], rows: np.ndarray, labels: np.ndarray) -> None:
        self.languages, self.codes = languages, codewords(len(languages))
        self.weights = fit_logistic(rows, (self.codes[labels] + 1) / 2)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's language, and its share of the likelihood of all.

        A bit counts by the loss that its classifier's margin gives it.
        """
        margins = rows @ self.weights[:-1] + self.weights[-1]
        losses = np.column_stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in self.codes])
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return losses.argmin(axis=1), 1 / likely.sum(axis=1)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column("text")):
            own = batch.slice(start, stop - start)
            rows = trigram_rows(own.column("text")).astype(np.float32)
            yield pa.record_batch([own.column("lang"), pa.array([row.tobytes() for row in rows], pa.binary())],
                                  ["lang", "row"])


def with_language(docs: DataFrame, most_per_language: int = MOST_PER_LANGUAGE) -> DataFrame:
    """Add each document's language, predicted from its letters.

    Reads ``doc_id``, ``text`` and ``lang``. Learns from at most about
    ``most_per_language`` documents of each language in ``lang``, never from ids that
    ``held_out`` marks. Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (a score below
    ``AMBIGUOUS``), in place of columns that already have these names, and keeps all others.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if no row has a language to learn from.
    """
    chosen = labelled_sample(docs.select("doc_id", "lang"), "lang", most_per_language).select("doc_id").distinct()
    sample = (docs.where(F.col("lang").isNotNull()).join(F.broadcast(chosen), "doc_id").select("lang", "text")
              .mapInArrow(_described, "lang string, row binary").toArrow())
    names = sorted(set(sample["lang"].to_pylist()))
    model = None
    if names:
        rows = np.array([np.frombuffer(row, np.float32) for row in sample["row"].to_pylist()])
        place = {name: k for k, name in enumerate(names)}
        model = LanguageModel(names, rows, np.array([place[x] for x in sample["lang"].to_pylist()]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(*ADDED_COLUMNS)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                own = batch.slice(start, stop - start)
                texts = own.column("text")
                known = np.array([shared.value is not None and _LETTER.search(text or "") is not None
                                  for text in texts.to_pylist()], dtype=bool)
                languages, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if known.any():
                    best, sure = shared.value.predict(trigram_rows(texts.filter(pa.array(known))))
                    languages[known], scores[known] = np.array(shared.value.languages, dtype=object)[best], sure
                yield pa.record_batch([*own.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                      [*own.schema.names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predicted, schema).withColumn("ambiguous", F.col("score") < AMBIGUOUS)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of all documents."""
    return with_language(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
