"""The declared checks of the market pipeline.

Nine checks guard the staging table and ten the marts. All are row
predicates, so each table's suite is one scan (see
:mod:`ledgerline.checks.suite`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.checks import rules
from ledgerline.checks.suite import (
    RowCheck,
    TableCheck,
    accepted_range_check,
    graded_report,
    not_null_check,
    run_row_checks,
    run_table_checks,
)
from ledgerline.plans import analytics


def staging_check_list() -> list[RowCheck]:
    """not_null on six columns; inclusive ranges on price, cap and rank."""
    return [
        not_null_check("coin_id"),
        not_null_check("symbol"),
        not_null_check("coin_name"),
        not_null_check("current_price_usd"),
        not_null_check("market_cap_rank"),
        not_null_check("ingestion_date"),
        accepted_range_check("current_price_usd", min_value=0),
        accepted_range_check("market_cap_usd", min_value=0),
        accepted_range_check("market_cap_rank", min_value=1, max_value=100),
    ]


def summary_check_list() -> list[RowCheck]:
    m = "daily_market_summary"
    return [
        not_null_check("report_date", model=m),
        not_null_check("coin_id", model=m),
        not_null_check("current_price_usd", model=m),
        accepted_range_check("price_range_usd", min_value=0, model=m),
        accepted_range_check("pct_supply_in_circulation", min_value=0, max_value=100, model=m,
                             where=F.col("pct_supply_in_circulation").isNotNull()),
    ]


def dominance_check_list() -> list[RowCheck]:
    m = "market_dominance"
    return [
        not_null_check("market_dominance_pct", model=m),
        accepted_range_check("market_dominance_pct", min_value=0, max_value=100, model=m),
    ]


def movers_check_list() -> list[RowCheck]:
    m = "top_movers_daily"
    return [
        not_null_check("price_change_pct_24h", model=m),
        not_null_check("rank_by_gain", model=m),
        not_null_check("rank_by_loss", model=m),
    ]


def staging_checks(staged: DataFrame, store_path: str | None = None) -> DataFrame:
    """Report ``(check_name, column_name, failures, status)`` of the nine staging checks."""
    return run_row_checks(staged, staging_check_list(), store_path)


def mart_checks(summary: DataFrame, dominance: DataFrame, movers: DataFrame,
                store_path: str | None = None) -> DataFrame:
    """Report ``(model, check_name, column_name, failures, status)`` of the ten mart checks."""
    parts = []
    for model, df, checks in (("daily_market_summary", summary, summary_check_list()),
                              ("market_dominance", dominance, dominance_check_list()),
                              ("top_movers_daily", movers, movers_check_list())):
        store = f"{store_path.rstrip('/')}/{model}" if store_path else None
        parts.append(run_row_checks(df, checks, store, with_model=True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "check_name", "column_name", "failures", "status")


def graded_staging_checks(staged: DataFrame, rank_since: str = "2026-03-01",
                          error_above: int = 100, store_path: str | None = None) -> DataFrame:
    """Staging checks graded ``error`` above ``error_above`` failures, ``warn`` above 0.

    The rank range check only reads rows from ``rank_since`` on.
    """
    checks = []
    for c in staging_check_list():
        where = (F.col("ingestion_date") >= F.lit(rank_since).cast("date")
                 if c.name == "accepted_range_market_cap_rank" else None)
        checks.append(RowCheck(c.name, c.column, c.violation, where=where,
                               warn_if="> 0", error_if=f"> {error_above}"))
    return graded_report(staged, checks, store_path)


def cross_table_checks(staged: DataFrame, raw: DataFrame, profiles: DataFrame, archive: DataFrame,
                       store_path: str, error_limits: dict[str, int]) -> DataFrame:
    """Report ``(check_name, failures, severity)`` of six checks within and between tables.

    A check warns above 0 failures and is an error above its entry in ``error_limits``,
    100 by default. Offending rows are stored under ``store_path`` by check.
    """
    rank_range = next(c for c in staging_check_list() if c.name == "accepted_range_market_cap_rank")
    checks = [
        (rank_range.name, staged.where(rank_range.offends()), F.count(F.lit(1))),
        ("unique_symbol", analytics.shared_symbols(profiles), F.count(F.lit(1))),
        ("relationships_coin_id", analytics.unprofiled_coins(staged, profiles), F.count(F.lit(1))),
        ("equal_rowcount_archive", analytics.staging_rowcount_vs_archive(staged, archive)
         .where("diff_count IS NULL OR diff_count > 0"), F.sum("diff_count")),
        ("fewer_rows_than_raw", analytics.staging_fewer_than_raw(staged, raw)
         .where("row_count_delta IS NULL OR row_count_delta > 0"), F.sum("row_count_delta")),
        ("equality_archive", analytics.archive_equality(staged, archive), rules.diff_failures()),
    ]
    return run_table_checks([TableCheck(name, rows, number, error_if=f"> {error_limits.get(name, 100)}")
                             for name, rows, number in checks], store_path)
