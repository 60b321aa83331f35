"""Keeping the staging table current from the raw table read as a stream.

Each micro-batch is typed and reduced to its best row per
``(coin_id, ingestion_date)``, then merged into the staging table: the days
it touches are read, combined with the batch, reduced again to the best row
per key, and written back with dynamic partition overwrite. "Best" is a
total order (later load, later update, then the remaining columns), so the
merge is associative and idempotent: rows may arrive in any order and in
any split, a replayed batch changes nothing, and the final table equals a
full rebuild. Unlike the incremental job, rows older than those stored
still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.staging import (
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    batch_days,
    best_keyed_snapshots,
    best_snapshots,
    with_surrogate_key,
)
from ledgerline.plans.tables import upsert_partitions
from ledgerline.sources.landing import RAW_SCHEMA
from ledgerline.streaming.ingest import ANY_AGE


def _best_of(current: DataFrame, batch: DataFrame) -> DataFrame:
    both = current.select(*STAGING_COLUMNS).unionByName(batch.select(*STAGING_COLUMNS))
    return with_surrogate_key(best_snapshots(both.drop("surrogate_key")))


def merge_into_staging(spark: SparkSession, raw_batch: DataFrame, staging_path: str) -> int:
    """Merge one batch of raw rows into the staging table; returns days rewritten."""
    days, _ = batch_days(raw_batch)
    if not days:
        return 0
    staged = with_surrogate_key(best_keyed_snapshots(raw_batch))
    return upsert_partitions(spark, staged, staging_path, key="surrogate_key",
                             partition_col="ingestion_date", schema=STAGING_SCHEMA,
                             columns=STAGING_COLUMNS, combine=_best_of, days=days)


def start_raw_to_staging(spark: SparkSession, raw_folder: str, staging_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream from the raw Parquet folder into the staging table."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", ANY_AGE).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(raw_folder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_staging(batch.sparkSession, batch, staging_path)

    writer = raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
