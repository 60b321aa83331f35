"""Table sinks on plain Parquet: full replace, catalog views, keyed partition upserts.

Plain Parquet has no ``MERGE``. A keyed upsert is expressed as: read the
target partitions the batch touches, drop rows whose key the batch carries,
add the batch, and write those partitions back with dynamic partition
overwrite. The merged partitions are first written to a journal folder
inside the table (hidden from readers by its leading underscore) and only
then swapped in, so a run stopped during the swap is completed by the next
run instead of losing rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import ntz_literal

MARK_DIR = "_high_water_mark"
JOURNAL_DIR = "_upsert_journal"
JOURNAL_STATE_DIR = "_upsert_journal_state"

_MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType())])
_STATE_SCHEMA = T.StructType([T.StructField("state", T.StringType()),
                              T.StructField("mark", T.TimestampNTZType())])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, on any file system."""
    fs, p = _fs_path(spark, pattern)
    return sorted(str(status.getPath().toString()) for status in fs.globStatus(p) or [])


def read_table_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None when missing."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_within: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` in full with ``df``."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_view(spark: SparkSession, name: str, sql: str, table_path: str) -> DataFrame:
    """Publish ``sql`` as a catalog view and return it.

    ``{table}`` in the text stands for the Parquet table at ``table_path``. Each read
    lists the table's files anew, so the view follows every rewrite, and it lives as
    long as the catalog does, not just this session.
    """
    source = "parquet.`" + table_path.replace("`", "``") + "`"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql.replace('{table}', source)}")
    return spark.table(name)


def read_mark(spark: SparkSession, table_path: str) -> dt.datetime | None:
    """The high-water mark stored beside the table, or None."""
    mark_path = f"{table_path.rstrip('/')}/{MARK_DIR}"
    if not path_exists(spark, mark_path):
        return None
    row = spark.read.schema(_MARK_SCHEMA).parquet(mark_path).first()
    return row["mark"] if row else None


def _one_row(spark: SparkSession, **values) -> DataFrame:
    """A one-row DataFrame of literals, built on the JVM side."""
    cols = []
    for name, value in values.items():
        if isinstance(value, dt.datetime) or (value is None and name == "mark"):
            cols.append((ntz_literal(value) if value is not None
                         else F.lit(None).cast("timestamp_ntz")).alias(name))
        else:
            cols.append(F.lit(value).alias(name))
    return spark.range(1).select(*cols)


def write_mark(spark: SparkSession, table_path: str, mark: dt.datetime) -> None:
    """Record the high-water mark after a successful write."""
    mark_path = f"{table_path.rstrip('/')}/{MARK_DIR}"
    _one_row(spark, mark=mark).write.mode("overwrite").parquet(mark_path)


def _journal_state(spark: SparkSession, table_path: str):
    path = f"{table_path.rstrip('/')}/{JOURNAL_STATE_DIR}"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_STATE_SCHEMA).parquet(path).first()


def _set_journal_state(spark: SparkSession, table_path: str, state: str,
                       mark: dt.datetime | None) -> None:
    path = f"{table_path.rstrip('/')}/{JOURNAL_STATE_DIR}"
    _one_row(spark, state=state, mark=mark).write.mode("overwrite").parquet(path)


def _swap_in(spark: SparkSession, table_path: str, partition_col: str,
             schema: T.StructType, columns: Sequence[str]) -> None:
    journal = f"{table_path.rstrip('/')}/{JOURNAL_DIR}"
    merged = spark.read.schema(schema).parquet(journal).select(*columns)
    (merged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path))


def recover_pending_upsert(spark: SparkSession, table_path: str, partition_col: str,
                           schema: T.StructType, columns: Sequence[str]) -> bool:
    """Finish an upsert whose merged partitions were journaled but not swapped in.

    Returns True when a pending upsert was completed (its mark is recorded).
    """
    state = _journal_state(spark, table_path)
    if state is None or state["state"] != "journaled":
        return False
    _swap_in(spark, table_path, partition_col, schema, columns)
    if state["mark"] is not None:
        write_mark(spark, table_path, state["mark"])
    _set_journal_state(spark, table_path, "applied", state["mark"])
    return True


def replace_by_key(key: str):
    """Merge rule: batch rows replace current rows with an equal ``key``."""
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        return current.join(batch.select(key), on=key, how="left_anti").unionByName(batch)
    return combine


def existing_partitions(spark: SparkSession, table_path: str, partition_col: str) -> set[str]:
    """Values of ``partition_col`` that have a folder in the table, as text."""
    fs, p = _fs_path(spark, f"{table_path.rstrip('/')}/{partition_col}=*")
    found = fs.globStatus(p) or []
    prefix = f"{partition_col}="
    return {str(st.getPath().getName())[len(prefix):] for st in found if st.isDirectory()}


def upsert_partitions(spark: SparkSession, batch: DataFrame, table_path: str, key: str,
                      partition_col: str, schema: T.StructType, columns: Sequence[str],
                      new_mark: dt.datetime | None = None, combine=None,
                      days: Sequence | None = None) -> int:
    """Replace rows of the table with an equal ``key`` and insert the rest.

    The key must determine the partition (here the day is part of the key),
    so only the partitions present in the batch are read and rewritten.
    ``days`` may name those partitions up front (a superset is harmless),
    which saves computing the batch just to find them.
    ``combine(current, batch)`` may replace the merge rule (default:
    :func:`replace_by_key`). Returns the number of partitions rewritten.
    """
    table_path = table_path.rstrip("/")
    journal = f"{table_path}/{JOURNAL_DIR}"
    batch = batch.select(*columns)
    if not path_exists(spark, table_path):
        first = (combine(batch.limit(0), batch) if combine else batch).select(*columns)
        (first.hint("rebalance", partition_col).write.mode("overwrite")
         .partitionBy(partition_col).parquet(table_path))
        if days is not None:
            return len(set(days))
        return spark.read.schema(schema).parquet(table_path).select(partition_col).distinct().count()
    recover_pending_upsert(spark, table_path, partition_col, schema, columns)
    if days is None:
        days = [r[0] for r in batch.select(partition_col).distinct().collect()]
    days = sorted(d for d in set(days) if d is not None) + ([None] if None in set(days) else [])
    if not days:
        return 0
    stored = existing_partitions(spark, table_path, partition_col)
    old = [d for d in days if d is not None and str(d) in stored]
    new = [d for d in days if d is not None and str(d) not in stored]
    both = bool(new) and (bool(old) or None in days)
    if both:
        # Both writes below read the batch; keep it rather than compute it twice.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    if new:
        # Days the table lacks are written directly: a run stopped here is
        # merged again, idempotently, by the next run.
        fresh = batch.where(F.col(partition_col).isin(new))
        fresh = (combine(fresh.limit(0), fresh) if combine else fresh).select(*columns)
        (fresh.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(table_path))
    if old or None in days:
        in_days = F.col(partition_col).isin(old) if old else F.lit(False)
        if None in days:
            in_days = in_days | F.col(partition_col).isNull()
        current = spark.read.schema(schema).parquet(table_path).where(in_days).select(*columns)
        merged = (combine or replace_by_key(key))(current, batch.where(in_days)).select(*columns)
        merged.write.mode("overwrite").parquet(journal)
        _set_journal_state(spark, table_path, "journaled", new_mark)
        _swap_in(spark, table_path, partition_col, schema, columns)
        _set_journal_state(spark, table_path, "applied", new_mark)
    if both:
        batch.unpersist()
    return len(days)
