"""The history of each coin's slowly changing attributes, kept as a stored table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.tables import matching_paths

ATTRIBUTES = ["symbol", "coin_name", "max_supply"]
HISTORY_SCHEMA = ("coin_id STRING, version BIGINT, symbol STRING, coin_name STRING, max_supply DOUBLE, "
                  "valid_from DATE, valid_to DATE")


def attribute_history(staged: DataFrame, history: DataFrame) -> DataFrame:
    """``history`` continued by staged rows: a row per period in which a coin's attributes stayed the same.

    A version is closed by the first later day on which any attribute differs; NULL
    differs from any value, and values that come back open a new version. Days without a
    row change nothing. Rows dated before a coin's open version are passed over, so rows
    that were used before may be given again.
    """
    coin = Window.partitionBy("coin_id")
    in_order = coin.orderBy("valid_from", F.col("version").isNull())
    values = F.struct(*ATTRIBUTES)
    days = staged.where("coin_id IS NOT NULL").select(
        "coin_id", F.lit(None).cast("long").alias("version"), *ATTRIBUTES, F.col("ingestion_date").alias("valid_from"))
    opened = F.max(F.when(F.col("version").isNotNull(), F.col("valid_from"))).over(coin)
    versions = (days.unionByName(history.where("valid_to IS NULL").drop("valid_to")).withColumn("opened", opened)
                .where("version IS NOT NULL OR opened IS NULL OR valid_from > opened")
                .withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where("NOT same")
                .withColumn("version", F.coalesce(F.max("version").over(coin), F.lit(1)) + F.row_number().over(in_order) - 1)
                .withColumn("valid_to", F.lead("valid_from").over(coin.orderBy("valid_from"))))
    return history.where("valid_to IS NOT NULL").unionByName(versions.select(*history.columns))


def read_attribute_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: the newest complete folder under ``path``, empty if there is none."""
    complete = sorted(matching_paths(spark, f"{path}/run-*/_SUCCESS"))
    if not complete:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(complete[-1].removesuffix("/_SUCCESS"))


def extend_attribute_history(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    """Add new days to the history stored at ``path`` and return it.

    Each run writes a folder of its own, which counts once it is complete. A run that is
    stopped leaves the history as it was and can be repeated.
    """
    runs = len(matching_paths(spark, f"{path}/run-*/_SUCCESS"))
    history = attribute_history(staged, read_attribute_history(spark, path))
    history.write.parquet(f"{path}/run-{runs:08d}-{uuid4().hex[:8]}")
    return read_attribute_history(spark, path)
