"""Landing raw market data: saved API responses and staged NDJSON files.

Both paths end in the raw landing table, an append-only Parquet table with
the envelope ``(ingestion_timestamp, source_api, raw_payload)`` and, for
file loads, the lineage ``(file_name, line_number)`` of each row. Rows never
pass through the driver: files are read by executors, parsed with Spark's
JSON functions and appended.

Staged files are NDJSON, usually compressed with gzip. They are read line by
line, so a file may be larger than an executor's memory; each line's number
follows from its place in the block of the file that Spark reads in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import ntz_literal
from ledgerline.functions.json_text import parse_json_array, parse_json_object, strip_landing_text

DEFAULT_SOURCE = "quotehub"

RAW_SCHEMA = T.StructType([
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    T.StructField("source_api", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
])
RAW_ENVELOPE = ["ingestion_timestamp", "source_api", "raw_payload"]

API_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw landing table at ``path`` (lineage columns NULL where absent).

    Includes the folders below it, which hold the batches of file streams.
    """
    return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def append_raw(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Add landed rows to the raw table at ``path``; ``mode`` is Spark's write mode."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    rows.select(*cols).write.mode(mode).parquet(path)


# Saved API responses.

# Request times in saved JSON responses: ISO text with up to microseconds.
RESPONSE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_api_responses(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Saved responses read with their declared schema (JSON lines by default)."""
    return (spark.read.schema(API_RESPONSE_SCHEMA).format(fmt)
            .option("timestampNTZFormat", RESPONSE_TIME_FORMAT).load(path))


def split_api_responses(responses: DataFrame, source_api: str = DEFAULT_SOURCE) -> DataFrame:
    """One raw landing row per element of each successful response body.

    Only ``http_status`` 200 bodies that are exactly one JSON array give
    rows; error objects, truncated text and ``[]`` give none. Elements are
    neither filtered nor deduplicated. ``position`` is the 0-based index in
    the array; the request time stands for the load time.
    """
    ok = responses.where(F.col("http_status") == 200).select(
        "response_id", "requested_at", parse_json_array(F.col("body")).alias("__body"))
    elements = ok.select(
        "response_id", "requested_at",
        F.posexplode(F.try_variant_get("__body", "$", "array<variant>")).alias("position", "__el"))
    return elements.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("requested_at").cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.lit(source_api).alias("source_api"), F.to_json("__el").alias("raw_payload"))


def response_parse_report(responses: DataFrame) -> DataFrame:
    """One row: responses seen, successful, rejected as unparseable, and empty."""
    body = parse_json_array(F.col("body"))
    ok = F.col("http_status") == 200
    length = F.array_size(F.try_variant_get(body, "$", "array<variant>"))
    return responses.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("successful"),
        F.count_if(ok & body.isNull()).alias("rejected"),
        F.count_if(ok & (length == 0)).alias("empty"),
    )


def land_api_responses(responses: DataFrame, raw_path: str, report_path: str,
                       source_api: str = DEFAULT_SOURCE) -> None:
    """Append the responses' elements to the raw table, and the run's parse report to its own."""
    append_raw(split_api_responses(responses, source_api), raw_path)
    response_parse_report(responses).write.mode("append").parquet(report_path)


# Staged NDJSON files.

def landing_text(spark: SparkSession, folder: str, glob: str | None = None, fmt: str = "text") -> DataFrame:
    """Staged files under ``folder``, found recursively or by ``glob`` (relative to it)."""
    reader = spark.read.format(fmt).option("lineSep", "\n")
    if glob is None:
        return reader.option("recursiveFileLookup", True).load(folder)
    return reader.load(f"{folder.rstrip('/')}/{glob}")


def read_landing_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Staged NDJSON files as ``(file_name, line_number, line)``; names are relative to ``folder``."""
    return numbered_lines(lines_with_origin(landing_text(spark, folder, glob), qualified_root(spark, folder)))


def qualified_root(spark: SparkSession, folder: str) -> str:
    """The fully qualified form of ``folder`` as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString()).rstrip("/")


def relative_file_name(root: str) -> Column:
    """The name of a row's file relative to ``root``, its percent codes resolved."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.when(F.startswith(path, F.lit(root + "/")), F.substring(path, len(root) + 2, 1 << 30)).otherwise(path)


def lines_with_origin(text: DataFrame, root: str) -> DataFrame:
    """Text lines with the ``file_name`` and ``block`` (offset in the file) that they were read from."""
    return text.select(relative_file_name(root).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                       F.col("value").alias("line"))


def numbered_lines(text: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, given lines with their file and block.

    One task reads a block's lines in order, so their row ids are consecutive. The
    lines of earlier blocks are counted in a pass of its own, which reads no text into
    rows. A final line break ends the last line rather than starting an empty one.
    """
    placed = text.withColumn("at", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    return (placed.join(blocks.select("file_name", "block", shift.alias("shift")), ["file_name", "block"])
            .select("file_name", (F.col("at") + F.col("shift")).alias("line_number"),
                    F.regexp_replace("line", r"\r$", "").alias("line")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``__payload`` (the object variant or NULL) and ``line_status``.

    ``loaded``: after one leading byte-order mark and surrounding white
    space are removed, exactly one JSON object with no repeated key.
    ``blank``: empty or white space only. ``rejected``: everything else
    (``null``, truncated records, repeated keys, trailing text).
    """
    payload = parse_json_object(F.col("line"))
    blank = F.regexp_replace(F.col("line"), r"\s", "") == ""
    status = (F.when(payload.isNotNull(), F.lit("loaded"))
              .when(F.coalesce(blank, F.lit(True)), F.lit("blank"))
              .otherwise(F.lit("rejected")))
    return lines.withColumn("__payload", payload).withColumn("line_status", status)


def load_lines(lines: DataFrame, load_ts: dt.datetime,
               source_api: str = DEFAULT_SOURCE) -> DataFrame:
    """Raw landing rows for every accepted line, all stamped with ``load_ts``.

    ``raw_payload`` is the accepted object's text, with the byte-order mark
    and surrounding white space removed.
    """
    accepted = classify_lines(lines).where(F.col("line_status") == "loaded")
    return accepted.select(
        ntz_literal(load_ts).alias("ingestion_timestamp"), F.lit(source_api).alias("source_api"),
        strip_landing_text(F.col("line")).alias("raw_payload"), "file_name", "line_number")


def load_report(lines: DataFrame) -> DataFrame:
    """Per staged file: all lines, loaded, rejected and blank; loaded + rejected + blank = lines."""
    c = classify_lines(lines)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_status") == "loaded").alias("loaded"),
        F.count_if(F.col("line_status") == "rejected").alias("rejected"),
        F.count_if(F.col("line_status") == "blank").alias("blank"),
    )


def load_landing_folder(spark: SparkSession, folder: str, raw_path: str | None,
                        load_ts: dt.datetime, source_api: str = DEFAULT_SOURCE,
                        glob: str | None = None) -> DataFrame:
    """Bulk-load every staged file under ``folder``; append to ``raw_path`` when given.

    Malformed records are skipped, never fatal. Returns the landed rows as
    read back from what was appended (or as computed, without a table).
    """
    rows = load_lines(read_landing_files(spark, folder, glob), load_ts, source_api)
    if raw_path is None:
        return rows
    append_raw(rows, raw_path)
    return (read_raw(spark, raw_path)
            .where(F.col("ingestion_timestamp") == ntz_literal(load_ts))
            .where(F.col("file_name").isNotNull())
            .select(*[f.name for f in RAW_SCHEMA.fields]))
