"""Continuous NDJSON ingestion: a file stream into the raw landing table.

The landing folder is read as a file stream of lines, and the stream's
checkpoint records which files were taken, so every file is loaded once
across stops and restarts (a file offered again under the same name is
skipped). Each micro-batch is written to its own folder of the raw table, named
by the stream and the batch, so that a replayed batch replaces itself, and rows
that other loads append to the same table stay in sight. A stream's name is the
id that Spark keeps in its checkpoint: one started afresh never overwrites
what an earlier one has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.landing import DEFAULT_SOURCE, append_raw, lines_with_origin, load_lines, numbered_lines, qualified_root

# Files count as new by name alone, however old their timestamps are.
ANY_AGE = "36500d"

_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def start_ndjson_ingest(spark: SparkSession, landing_folder: str, raw_path: str, checkpoint: str,
                        glob: str | None = None, source_api: str = DEFAULT_SOURCE,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start loading staged files from ``landing_folder`` into the raw table at ``raw_path``.

    Every row of a micro-batch is stamped with that batch's start time.
    Files are found in all folders below, or by ``glob`` (relative to the folder).
    With ``available_now`` the query stops by itself once the files present
    at start have been loaded; otherwise it keeps watching the folder.
    """
    source = f"{landing_folder.rstrip('/')}/{glob}" if glob else landing_folder
    reader = spark.readStream.schema(_TEXT_SCHEMA).option("lineSep", "\n").option("maxFileAge", ANY_AGE)
    if not glob:
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = (lines_with_origin(reader.format("text").load(source), qualified_root(spark, landing_folder))
             .withColumn("started", F.current_timestamp().cast("timestamp_ntz")))

    def store(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.read.json(f"{checkpoint}/metadata").first()["id"]
        started = batch.select("started").first()
        if started:
            rows = load_lines(numbered_lines(batch.drop("started")), started[0], source_api)
            append_raw(rows, f"{raw_path}/stream-{stream}/batch-{batch_id}", mode="overwrite")

    writer = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
