"""The daily end-to-end refresh as one Spark job.

Steps, in order: load the staged files that no earlier run has loaded into the raw
table, verify the load landed, grade the raw table's freshness, upsert staging, rebuild the
summary and dominance tables, publish the movers view, run the staging and
mart checks. A step that raises, a failed verification, an ``error``
freshness grade or any failing check marks the step ``failed`` and every
later step ``skipped``; a ``warn`` grade is reported and the run goes on.
Checks run last, so a failure there leaves the published data in place and
keeps the offending rows. Why a step failed is logged.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.checks import rules
from ledgerline.plans import market_checks, marts
from ledgerline.plans.staging import read_staging, run_incremental
from ledgerline.plans.tables import publish_view, replace_table
from ledgerline.sources.landing import read_raw
from ledgerline.sources.new_files import load_new_files

LOG = logging.getLogger(__name__)

STEPS = ["load", "verify", "freshness", "stage", "summary", "dominance", "movers", "checks"]

REPORT_SCHEMA = T.StructType([
    T.StructField("step_order", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
])


@dataclass
class RefreshPaths:
    """Where the refresh reads and writes; every path is on shared storage."""

    landing: str
    raw: str
    staging: str
    summary: str
    dominance: str
    check_failures: str
    landing_glob: str | None = None
    movers_view: str = "top_movers_daily"


class StepFailed(RuntimeError):
    """A step finished but its result says the run must stop."""


def run_daily_refresh(spark: SparkSession, paths: RefreshPaths, as_of: dt.datetime) -> DataFrame:
    """Run every step for the load at ``as_of`` and return ``(step_order, step, status)``."""
    statuses: list[str] = []

    def load():
        load_new_files(spark, paths.landing, paths.raw, load_ts=as_of, glob=paths.landing_glob)

    def verify():
        row = rules.recent_load(read_raw(spark, paths.raw), "ingestion_timestamp", as_of).first()
        if not row["passed"]:
            raise StepFailed("no raw rows in the hour before the run")

    def freshness():
        row = rules.source_freshness(read_raw(spark, paths.raw), "ingestion_timestamp", as_of).first()
        if row["status"] == "error":
            raise StepFailed("raw table is stale")
        return "warn" if row["status"] == "warn" else "ok"

    def stage():
        run_incremental(spark, read_raw(spark, paths.raw), paths.staging)

    def summary():
        replace_table(marts.daily_market_summary(read_staging(spark, paths.staging)), paths.summary)

    def dominance():
        dom = marts.sorted_for_storage(marts.market_dominance(read_staging(spark, paths.staging)))
        replace_table(dom, paths.dominance)

    def movers():
        publish_view(spark, paths.movers_view, marts.MOVERS_VIEW, paths.staging)

    def checks():
        staged = read_staging(spark, paths.staging)
        store = paths.check_failures.rstrip("/")
        stg = market_checks.staging_checks(staged, f"{store}/stg_market_snapshots").collect()
        mart = market_checks.mart_checks(
            spark.read.parquet(paths.summary), spark.read.parquet(paths.dominance),
            spark.table(paths.movers_view), store).collect()
        if any(r["status"] == "fail" for r in stg + mart):
            raise StepFailed("data checks failed")

    actions = [load, verify, freshness, stage, summary, dominance, movers, checks]
    failed = False
    for step, action in zip(STEPS, actions, strict=True):
        if failed:
            statuses.append("skipped")
            continue
        try:
            outcome = action()
            statuses.append(outcome or "ok")
        except Exception:
            LOG.exception("refresh at %s: step %s failed", as_of, step)
            statuses.append("failed")
            failed = True
    rows = [F.struct(F.lit(i + 1).alias("step_order"), F.lit(step).alias("step"), F.lit(status).alias("status"))
            for i, (step, status) in enumerate(zip(STEPS, statuses))]
    return spark.range(1).select(F.inline(F.array(*rows)))
