"""Batch loads of a landing folder that take only files no earlier load has taken.

Each load has a number and two folders inside the raw table. Its plan, written first,
names the files that it takes and its load time (readers of the table skip the plans,
for the leading underscore). Its rows follow in a folder of their own, which is
complete once Spark has left its success marker there. A load that was stopped in
between is repeated from its plan by the next run, with the same files and load time,
and replaces what it had stored. One run at a time may load into a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz_literal
from ledgerline.plans.tables import matching_paths
from ledgerline.sources.landing import (
    DEFAULT_SOURCE,
    append_raw,
    landing_text,
    lines_with_origin,
    load_lines,
    numbered_lines,
    qualified_root,
    relative_file_name,
)

PLANS = "_loads"


def _complete(spark: SparkSession, folders: str) -> set[int]:
    """The numbers of the folders ``<folders>-<number>`` that were written to their end."""
    return {int(path.rsplit("/", 2)[1].rsplit("-", 1)[1]) for path in matching_paths(spark, f"{folders}-*/_SUCCESS")}


def planned_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every file that a load has taken: ``file_name``, ``file_path`` and ``load_time``."""
    return spark.read.parquet(*[f"{raw_path}/{PLANS}/plan-{number}"
                                for number in sorted(_complete(spark, f"{raw_path}/{PLANS}/plan"))])


def _store_rows(spark: SparkSession, folder: str, raw_path: str, number: int, source_api: str) -> int:
    """Load the files of a plan into its folder of the raw table; returns how many they are."""
    plan = spark.read.parquet(f"{raw_path}/{PLANS}/plan-{number}").collect()
    # Spark lists the folder on the driver too, and skips all files but these unread.
    chosen = landing_text(spark, folder).where(F.col("_metadata.file_path").isin([row.file_path for row in plan]))
    lines = numbered_lines(lines_with_origin(chosen, qualified_root(spark, folder)))
    append_raw(load_lines(lines, plan[0].load_time, source_api), f"{raw_path}/load-{number}", mode="overwrite")
    return len(plan)


def load_new_files(spark: SparkSession, folder: str, raw_path: str, load_ts: dt.datetime,
                   source_api: str = DEFAULT_SOURCE, glob: str | None = None) -> int:
    """Load the staged files under ``folder`` that are new to the raw table at ``raw_path``.

    Returns the number of files loaded, those of an earlier, stopped load included. A
    file is known by its name relative to ``folder``; one that changes after it was
    loaded isn't loaded again. Malformed records are skipped, never fatal.
    """
    raw_path = raw_path.rstrip("/")
    plans = _complete(spark, f"{raw_path}/{PLANS}/plan")
    loaded = sum(_store_rows(spark, folder, raw_path, number, source_api)
                 for number in sorted(plans - _complete(spark, f"{raw_path}/load")))
    offered = landing_text(spark, folder, glob, "binaryFile").select(
        relative_file_name(qualified_root(spark, folder)).alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"), ntz_literal(load_ts).alias("load_time"))
    if plans:
        offered = offered.join(planned_files(spark, raw_path), "file_name", "left_anti")
    if offered.isEmpty():
        return loaded
    number = max(plans, default=0) + 1
    # The tasks that compare the names stay apart; only their results are gathered into few files.
    offered.hint("rebalance").write.mode("overwrite").parquet(f"{raw_path}/{PLANS}/plan-{number}")
    return loaded + _store_rows(spark, folder, raw_path, number, source_api)
