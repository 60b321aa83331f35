"""Typing raw market payloads and keeping the staging table current.

The raw landing table holds one JSON payload per coin per load. Staging
keeps one typed row per ``(coin_id, ingestion_date)``: the snapshot with the
greatest ``ingestion_timestamp``, then the greatest ``coin_last_updated_at``
(NULL lowest), keyed by an MD5 surrogate key of coin and day.

Three ways keep the table current, all producing the same rows:

* :func:`stage_snapshots` rebuilds from the whole raw table;
* :func:`run_incremental` reads only raw rows past the stored high-water
  mark and upserts them, rewriting only the days they touch;
* :func:`restage_days` recomputes chosen days from all their raw rows,
  picking up late loads that the mark skips.

The streaming path lives in :mod:`ledgerline.streaming.staging`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import ntz_literal, surrogate_key
from ledgerline.operators.ranking import keep_greatest
from ledgerline.plans.tables import (
    existing_partitions,
    path_exists,
    read_mark,
    recover_pending_upsert,
    upsert_partitions,
    write_mark,
)

# Staged column, payload key and target type for every typed payload field,
# in staging column order.
PAYLOAD_FIELDS: list[tuple[str, str, str]] = [
    ("coin_id", "id", "string"),
    ("symbol", "symbol", "string"),
    ("coin_name", "name", "string"),
    ("current_price_usd", "current_price", "double"),
    ("high_24h_usd", "high_24h", "double"),
    ("low_24h_usd", "low_24h", "double"),
    ("price_change_24h_usd", "price_change_24h", "double"),
    ("price_change_pct_24h", "price_change_percentage_24h", "double"),
    ("market_cap_usd", "market_cap", "double"),
    ("market_cap_rank", "market_cap_rank", "bigint"),
    ("total_volume_usd", "total_volume", "double"),
    ("circulating_supply", "circulating_supply", "double"),
    ("total_supply", "total_supply", "double"),
    ("max_supply", "max_supply", "double"),
    ("ath_usd", "ath", "double"),
    ("ath_change_pct", "ath_change_percentage", "double"),
    ("ath_date", "ath_date", "timestamp_ntz"),
    ("atl_usd", "atl", "double"),
    ("atl_change_pct", "atl_change_percentage", "double"),
    ("atl_date", "atl_date", "timestamp_ntz"),
    ("coin_last_updated_at", "last_updated", "timestamp_ntz"),
]

STAGING_KEY = ["coin_id", "ingestion_date"]
# Snapshot preference inside one key: later load first, then later update.
STAGING_ORDER = ["ingestion_timestamp", "coin_last_updated_at"]
STAGING_COLUMNS = (["surrogate_key"] + [f[0] for f in PAYLOAD_FIELDS]
                   + ["ingestion_timestamp", "ingestion_date"])

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
                "timestamp_ntz": T.TimestampNTZType()}
STAGING_SCHEMA = T.StructType(
    [T.StructField("surrogate_key", T.StringType())]
    + [T.StructField(name, _SPARK_TYPES[kind]) for name, _, kind in PAYLOAD_FIELDS]
    + [T.StructField("ingestion_timestamp", T.TimestampNTZType()),
       T.StructField("ingestion_date", T.DateType())])

# Text that reads as a number: optional sign, digits with an optional
# fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that reads as a timestamp: date, `T` or space, time, optional
# fraction, optional `Z` or `+HH:MM` zone, which is dropped unconverted.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def json_path(key: str) -> str:
    """Variant path of a top-level key, quoted so any key text works."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field_value(payload: Column, key: str) -> Column:
    """The payload value of ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(payload, json_path(key), "variant")


def field_text(payload: Column, key: str) -> Column:
    """The payload value of ``key`` rendered as text (numbers as their digits)."""
    return F.try_variant_get(payload, json_path(key), "string")


def typed_text(text: Column, kind: str) -> Column:
    """Read a field given as text (numbers as their digits) as its staging type.

    Numbers accept a JSON number or text holding a decimal number; the
    integer type keeps the integer part. Timestamps accept ISO text with
    ``T`` or a space, dropping any zone suffix without converting.
    Unreadable values give NULL.
    """
    if kind == "string":
        return text
    if kind == "double":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    if kind == "bigint":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double").try_cast("bigint"))
    if kind == "timestamp_ntz":
        bare = F.regexp_replace(text, ZONE_SUFFIX, "")
        return F.when(text.rlike(TIMESTAMP_TEXT), bare.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown field type {kind!r}")


def typed_field(payload: Column, key: str, kind: str) -> Column:
    """Read one payload field as its staging type; unreadable values give NULL."""
    return typed_text(field_text(payload, key), kind)


def readable(payload: Column, key: str, kind: str) -> Column:
    """False when the key holds a non-null value that cannot be read as ``kind``."""
    value = field_value(payload, key)
    present = value.isNotNull() & ~F.is_variant_null(value)
    return ~present | typed_field(payload, key, kind).isNotNull()


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Raw rows with their payload parsed once into a ``payload`` variant.

    The payload may be stored as JSON text or as a variant already.
    """
    payload_type = raw.schema["raw_payload"].dataType
    if isinstance(payload_type, T.VariantType):
        return raw.select("ingestion_timestamp", F.col("raw_payload").alias("payload"))
    return raw.select("ingestion_timestamp", F.try_parse_json("raw_payload").alias("payload"))


# All typed payload keys read as text in one pass over each parsed object.
_TEXT_STRUCT = "struct<" + ",".join(f"`{key}`:string" for _, key, _ in PAYLOAD_FIELDS) + ">"


def typed_rows(raw: DataFrame) -> DataFrame:
    """Typed snapshot rows for every raw row, with ``__has_id`` telling whether the
    payload has an ``id`` key (unparseable payloads have none)."""
    parsed = parse_payloads(raw)
    texts = parsed.select(
        "ingestion_timestamp",
        field_value(F.col("payload"), "id").isNotNull().alias("__has_id"),
        F.try_variant_get("payload", "$", _TEXT_STRUCT).alias("__t"))
    return texts.select(
        *[typed_text(F.col("__t")[key], kind).alias(name) for name, key, kind in PAYLOAD_FIELDS],
        F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.to_date("ingestion_timestamp").alias("ingestion_date"),
        F.col("__has_id"),
    )


def type_payloads(raw: DataFrame) -> DataFrame:
    """Typed snapshot rows, one per raw row whose payload has an ``id`` key.

    A JSON ``null`` id keeps its row as a NULL ``coin_id``; text is not
    trimmed. The object is cast once to a struct of text fields, and each
    field is then read as its type.
    """
    return typed_rows(raw).where(F.col("__has_id")).drop("__has_id")


def best_snapshots(typed: DataFrame) -> DataFrame:
    """One row per ``(coin_id, ingestion_date)``, NULL coin_id forming one group."""
    return keep_greatest(typed, STAGING_KEY, STAGING_ORDER)


def best_keyed_snapshots(raw: DataFrame) -> DataFrame:
    """Best typed row per key among raw rows whose payload has an ``id`` key.

    The key-present test is applied after the aggregate, on a copy carried
    through it: placed before, the optimizer would push it below the parse
    and every payload would be parsed twice. Rows without the key form
    groups of their own and are dropped at the end.
    """
    rows = typed_rows(raw).withColumn("__keep", F.col("__has_id"))
    best = keep_greatest(rows, STAGING_KEY + ["__has_id"], STAGING_ORDER)
    return best.where(F.col("__keep")).drop("__has_id", "__keep")


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add the staging key and put the columns in staging order."""
    keyed = df.withColumn("surrogate_key", surrogate_key(["coin_id", "ingestion_date"]))
    return keyed.select(*STAGING_COLUMNS)


def stage_snapshots(raw: DataFrame) -> DataFrame:
    """Full rebuild of the staging rows from a raw landing DataFrame."""
    return with_surrogate_key(best_keyed_snapshots(raw))


def raw_after(raw: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Raw rows strictly newer than ``mark``; every row when there is none.

    The mark is a literal, so the predicate reaches the Parquet scan.
    """
    return raw if mark is None else raw.where(F.col("ingestion_timestamp") > ntz_literal(mark))


def batch_days(raw: DataFrame) -> tuple[list[dt.date], dt.datetime | None]:
    """Ingestion days a raw batch touches and its newest timestamp, from one cheap aggregate.

    Only the timestamp column is read; the payloads are not parsed.
    """
    per_day = raw.groupBy(F.to_date("ingestion_timestamp").alias("d")).agg(
        F.max("ingestion_timestamp").alias("m")).collect()
    days = [r["d"] for r in per_day if r["d"] is not None]
    marks = [r["m"] for r in per_day if r["m"] is not None]
    return days, (max(marks) if marks else None)


def create_staging(spark: SparkSession, path: str) -> None:
    """Make an empty staging table at ``path`` if there is none."""
    if not path_exists(spark, path):
        (spark.createDataFrame([], STAGING_SCHEMA).write.mode("overwrite")
         .partitionBy("ingestion_date").parquet(path))


def run_incremental(spark: SparkSession, raw: DataFrame, target_path: str) -> dict:
    """One incremental run of the staging table stored at ``target_path``.

    Reads raw rows strictly newer than the stored high-water mark, or all rows
    when none is stored: the table is then missing, or a first run stopped
    partway and may lack any of its days. Stages them, replaces rows with an
    equal surrogate key and inserts the rest, rewriting only the days the
    batch touches. The mark is recorded after the write succeeds, so a run
    stopped midway is replayed in full by the next one, and the upsert is
    idempotent. Returns a small summary of the run.
    """
    recover_pending_upsert(spark, target_path, "ingestion_date", STAGING_SCHEMA, STAGING_COLUMNS)
    mark = read_mark(spark, target_path)
    batch = raw_after(raw, mark)
    days, new_mark = batch_days(batch)
    if new_mark is None:
        create_staging(spark, target_path)
        return {"mark": mark, "new_mark": mark, "days": 0}
    new_mark = max(new_mark, mark) if mark else new_mark
    staged = stage_snapshots(batch)
    written = upsert_partitions(spark, staged, target_path, key="surrogate_key",
                                partition_col="ingestion_date", schema=STAGING_SCHEMA,
                                columns=STAGING_COLUMNS, new_mark=new_mark, days=days)
    write_mark(spark, target_path, new_mark)
    return {"mark": mark, "new_mark": new_mark, "days": written}


def day_window(days: Sequence[dt.date]) -> Column:
    """Predicate on ``ingestion_timestamp`` for whole days, as scan-friendly ranges."""
    conds = None
    for d in days:
        lo = dt.datetime(d.year, d.month, d.day)
        hi = lo + dt.timedelta(days=1)
        cond = ((F.col("ingestion_timestamp") >= ntz_literal(lo))
                & (F.col("ingestion_timestamp") < ntz_literal(hi)))
        conds = cond if conds is None else conds | cond
    if conds is None:
        raise ValueError("restage_days needs at least one day")
    return conds


def restage_days(spark: SparkSession, raw: DataFrame, target_path: str,
                 days: Sequence[dt.date]) -> dict:
    """Recompute the chosen ingestion days from all their raw rows.

    Only the partitions of those days are overwritten; every other day is left byte
    for byte. A chosen day without any raw row ends up empty and is reported back.
    """
    days = sorted(set(days))
    chosen = raw.where(day_window(days))
    present = set(batch_days(chosen)[0])
    staged = stage_snapshots(chosen)
    if present:
        (staged.hint("rebalance", "ingestion_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingestion_date").parquet(target_path))
    missing = [d for d in days if d not in present]
    empty_days(spark, target_path, missing)
    return {"rewritten": sorted(present), "without_raw_rows": missing}


def empty_days(spark: SparkSession, target_path: str, days: Sequence[dt.date]) -> None:
    """Overwrite the stored partitions of ``days`` with no rows.

    Dynamic overwrite leaves partitions that get no new rows, so they are named here.
    """
    nothing = T.StructType([f for f in STAGING_SCHEMA.fields if f.name != "ingestion_date"])
    for day in {str(d) for d in days} & existing_partitions(spark, target_path, "ingestion_date"):
        (spark.createDataFrame([], nothing).coalesce(1).write.mode("overwrite")
         .parquet(f"{target_path.rstrip('/')}/ingestion_date={day}"))


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staging table at ``path`` in staging column order."""
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)
