"""List and remove secrets in documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.secret_layers import KINDS, Span, secret_spans

PLACEHOLDER = "[secret]"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())]))
_SPANS_SQL = "array<struct<kind:string,start:int,end:int,depth:int>>"


def _without(text: str | None, spans: list[Span]) -> str | None:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], PLACEHOLDER]
        done = max(done, span.end)
    return "".join([*parts, text[done:]]) if spans else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the spans found in ``text``, and ``clean_text``, the text without them.

    ``secrets`` holds ``kind``, ``start`` and ``end`` in code points, and ``depth``, how often
    the text had to be decoded; 0 stands for secrets in plain sight. In ``clean_text``
    each run of overlapping spans is one placeholder. A null or empty text has no
    secrets and stays as it is. Columns that already have these names are replaced,
    all others are kept.
    """
    docs = docs.drop("secrets", "clean_text")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [secret_spans(text or "") for text in texts]
            clean = [_without(text, own) for text, own in zip(texts, spans, strict=True)]
            yield pa.record_batch(
                [*batch.columns, pa.array([[span._asdict() for span in own] for own in spans], _SPANS),
                 pa.array(clean, pa.string())], [*batch.schema.names, "secrets", "clean_text"])

    schema = docs.withColumns({"secrets": F.lit(None).cast(_SPANS_SQL), "clean_text": F.lit("")}).schema
    for field in schema.fields[-2:]:
        field.nullable = True
    return docs.mapInArrow(searched, schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in all documents."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    plain = F.filter("secrets", lambda x: x["depth"] == 0)
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return (found.select("doc_id", "secrets", plain.alias("plain"))
            .select("doc_id", *counts, F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"),
                    _joined(F.col("secrets")).alias("spans")))
