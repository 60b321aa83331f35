"""File and catalog sources: typed CSV seeds and pattern-selected table scans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.operators.reshape import union_relations

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType | str,
                         sep: str = ",") -> DataFrame:
    """Headered CSV read with declared types; an empty field is NULL.

    Timestamps are read as wall-clock values (TIMESTAMP_NTZ when declared
    so), dates as ``yyyy-MM-dd``. Text such as ``N/A`` stays text.
    """
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("nullValue", "").option("emptyValue", None)
            .option("dateFormat", CSV_DATE_FORMAT)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("mode", "PERMISSIVE")
            .csv(path))


def like_to_regex(pattern: str) -> re.Pattern:
    """A case-insensitive regex for a SQL ``LIKE`` pattern (``%`` and ``_`` wildcards)."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE | re.DOTALL)


def tables_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                      exclude: str = "") -> list[tuple[str, str]]:
    """``(schema, table)`` pairs of the catalog matching both ``LIKE`` patterns.

    Matching is case-insensitive; names matching ``exclude`` are dropped.
    The list is sorted, as the union's column order depends on it.
    """
    schema_re, table_re = like_to_regex(schema_pattern), like_to_regex(table_pattern)
    exclude_re = like_to_regex(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not schema_re.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary:
                continue
            if table_re.match(t.name) and not (exclude_re and exclude_re.match(t.name)):
                found.append((db.name.lower(), t.name.lower()))
    return sorted(set(found))


def tables_by_prefix(spark: SparkSession, schema: str, prefix: str,
                     exclude: str = "") -> list[tuple[str, str]]:
    """Tables of one schema whose name is ``LIKE prefix%`` (``_`` stays a wildcard)."""
    return [(s, t) for s, t in tables_by_pattern(spark, "%", prefix + "%", exclude)
            if s == schema.lower()]


def union_tables(spark: SparkSession, tables: list[tuple[str, str]],
                 source_column_name: str = "_source_relation", **kwargs) -> DataFrame:
    """Schema-aligning union of catalog tables with a ``schema.table`` lineage column."""
    if not tables:
        raise ValueError("no table matched")
    rels = [(f"{s}.{t}", spark.table(f"`{s}`.`{t}`")) for s, t in tables]
    return union_relations(rels, source_column_name=source_column_name, **kwargs)
