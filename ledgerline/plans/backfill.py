"""Rebuild the staging table week by week, in runs that can be stopped and resumed.

Each finished week is logged in a folder of its own, after its days are written, so
a resumed backfill goes on at the first week without a log entry and repeats at most
one week. A log belongs to one backfill: give the next one a new path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.staging import create_staging, day_window, empty_days, read_staging, restage_days
from ledgerline.plans.tables import existing_partitions, matching_paths

LOG_SCHEMA = "week_number BIGINT, week_start DATE, week_end DATE, raw_rows BIGINT, staged_rows BIGINT"
NO_ROWS_DAY = dt.date(2026, 1, 1)


def finished_weeks(spark: SparkSession, log_path: str) -> DataFrame:
    """The log: one row per finished week."""
    done = [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{log_path}/week-*/_SUCCESS")]
    reader = spark.read.schema(LOG_SCHEMA)
    return reader.parquet(*done) if done else spark.createDataFrame([], LOG_SCHEMA)


def backfill_by_week(spark: SparkSession, raw: DataFrame, staging_path: str, log_path: str) -> DataFrame:
    """Stage all raw rows in weeks counted from the first day, and return the log.

    Weeks without raw rows are logged too. Stored days outside the raw rows' period end
    up empty. An empty raw table counts as one week from ``NO_ROWS_DAY``.
    """
    log_path = log_path.rstrip("/")
    create_staging(spark, staging_path)
    bounds = raw.agg(F.to_date(F.min("ingestion_timestamp")), F.to_date(F.max("ingestion_timestamp"))).first()
    first, last = bounds[0] or NO_ROWS_DAY, bounds[1] or NO_ROWS_DAY
    done = {row.week_number for row in finished_weeks(spark, log_path).select("week_number").collect()}
    for number in range(1, (last - first).days // 7 + 2):
        if number in done:
            continue
        days = [first + dt.timedelta(days=7 * number - 7 + k) for k in range(7)]
        restage_days(spark, raw, staging_path, days)
        end = days[-1] + dt.timedelta(days=1)
        staged = read_staging(spark, staging_path).where(F.col("ingestion_date").between(days[0], days[-1]))
        counts = raw.where(day_window(days)).agg(F.count(F.lit(1)).alias("raw_rows"))
        (counts.select(F.lit(number).cast("bigint").alias("week_number"), F.lit(days[0]).alias("week_start"),
                       F.lit(end).alias("week_end"), "raw_rows", F.lit(staged.count()).cast("bigint").alias("staged_rows"))
         .write.mode("overwrite").parquet(f"{log_path}/week-{number}"))
    outside = [day for day in map(dt.date.fromisoformat, existing_partitions(spark, staging_path, "ingestion_date"))
               if not first <= day <= last]
    empty_days(spark, staging_path, outside)
    return finished_weeks(spark, log_path)
