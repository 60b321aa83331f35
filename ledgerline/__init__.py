"""ledgerline: incremental ELT and data-quality operators on Apache Spark.

The package lands semi-structured market snapshots, types and deduplicates
them into a keyed staging table (batch, incremental or streaming), builds
market marts on top, and offers the same building blocks as general
DataFrame operators: reshaping, schema-aligning unions, date spines,
surrogate keys, URL and distance functions, and a suite of data checks.

Layout:
    functions/  Column-level expressions (keys, safe arithmetic, URLs, slugs).
    operators/  DataFrame-to-DataFrame operators (dedup, pivot, union, ...).
    checks/     Data-quality checks and the fused, graded check runner.
    sources/    Landing readers (API responses, NDJSON, CSV) and catalog scans.
    plans/      The market pipeline: staging, marts, refresh, analytics.
    streaming/  Structured Streaming ingestion and staging.
"""

__version__ = "0.1.0"
