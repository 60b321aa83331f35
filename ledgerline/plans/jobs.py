"""Runnable jobs over a folder of Parquet tables, one per query.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns its result as a DataFrame.
Parameters that a run fixes (an as-of time, thresholds, days) are keyword
arguments with the values the jobs are usually run with.

Jobs that publish a table (staging, summary, dominance, the quarantine,
stored check offenders) write it under ``output_dir`` when given, else under
a new folder in the session's checkpoint directory, and return what they
stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.checks import raise_on_error, rules
from ledgerline.operators.ranking import ranked_values
from ledgerline.plans import analytics, backfill, coins, market_checks, marts, prices
from ledgerline.plans.staging import stage_snapshots
from ledgerline.plans.tables import path_exists, publish_view, replace_table
from ledgerline.session import checkpoint_root
from ledgerline.sources.landing import load_report, response_parse_report


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_or_none(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The Parquet table ``name`` under ``tables_dir``, None if there is none."""
    exists = path_exists(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    return table(spark, tables_dir, name) if exists else None


def staged(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Staging rows rebuilt from the raw landing table.

    With ``reused`` the rows are written once to a table under the
    checkpoint folder and read back, cutting the lineage: a job that reads
    them more than once (a total joined back to its rows, checks that both
    count and store offenders) then parses the raw payloads only once.
    """
    rows = stage_snapshots(table(spark, tables_dir, "market_raw"))
    if not reused:
        return rows
    return publish(rows, output_path(spark, "staged_snapshots"))


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Where a job publishes ``name``: under ``output_dir`` or a new checkpoint folder.

    Raises if neither is set, as nothing could be stored then.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}"
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return what was stored."""
    replace_table(df, path, partition_by=partition_by or [])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Pipeline models.

def stage_market_snapshots(spark, tables_dir, output_dir: str | None = None):
    """Full rebuild of the staging table, partitioned by ingestion day."""
    path = output_path(spark, "stg_market_snapshots", output_dir)
    return publish(staged(spark, tables_dir).hint("rebalance", "ingestion_date"), path, ["ingestion_date"])


def daily_market_summary(spark, tables_dir, output_dir: str | None = None):
    """The summary table, replaced in full."""
    path = output_path(spark, "daily_market_summary", output_dir)
    return publish(marts.daily_market_summary(staged(spark, tables_dir)), path)


def market_dominance(spark, tables_dir, output_dir: str | None = None):
    """The dominance table, replaced in full and stored by day and rank."""
    path = output_path(spark, "market_dominance", output_dir)
    return publish(marts.sorted_for_storage(marts.market_dominance(staged(spark, tables_dir, reused=True))), path)


def top_movers_daily(spark, tables_dir, output_dir: str | None = None):
    """The movers mart, published as a catalog view over the stored staging table."""
    path = output_path(spark, "stg_market_snapshots", output_dir)
    replace_table(staged(spark, tables_dir).hint("rebalance", "ingestion_date"), path, ["ingestion_date"])
    return publish_view(spark, "top_movers_daily", marts.MOVERS_VIEW, path)


def top_gainers_per_day(spark, tables_dir):
    """Movers with ``rank_by_gain <= k``; ties can give more than k rows a day."""
    return marts.top_gainers(marts.top_movers_daily(staged(spark, tables_dir, reused=True)))


def top_losers_per_day(spark, tables_dir):
    """Movers with ``rank_by_loss <= k``; ties can give more than k rows a day."""
    return marts.top_losers(marts.top_movers_daily(staged(spark, tables_dir, reused=True)))


def top_dominant_coins(spark, tables_dir):
    """The ``k`` most dominant coin-days."""
    return marts.top_dominant(marts.market_dominance(staged(spark, tables_dir, reused=True)))


def staging_checks(spark, tables_dir, output_dir: str | None = None):
    """The nine staging checks; offending rows are stored per check."""
    store = output_path(spark, "staging_check_failures", output_dir)
    return market_checks.staging_checks(staged(spark, tables_dir, reused=True), store)


def mart_checks(spark, tables_dir, output_dir: str | None = None):
    """Publish the three marts and run their ten checks; offending rows are stored per mart and check."""
    rows = staged(spark, tables_dir, reused=True)
    summary, dominance, movers = (
        publish(build(rows), output_path(spark, name, output_dir))
        for name, build in (("daily_market_summary", marts.daily_market_summary),
                            ("market_dominance", marts.market_dominance), ("top_movers_daily", marts.top_movers_daily)))
    return market_checks.mart_checks(summary, dominance, movers, output_path(spark, "mart_check_failures", output_dir))


def graded_check_report(spark, tables_dir, error_above: int = 100, output_dir: str | None = None,
                        fail_on_error: bool = False):
    """Staging checks graded against thresholds; with ``fail_on_error`` an error grade raises."""
    store = output_path(spark, "graded_check_failures", output_dir)
    report = market_checks.graded_staging_checks(staged(spark, tables_dir, reused=True), error_above=error_above,
                                                 store_path=store)
    if fail_on_error:
        raise_on_error(report)
    return report


def backfill_by_week(spark, tables_dir, output_dir: str | None = None):
    """The staging table rebuilt week by week; returns the log of what each week read and wrote."""
    return backfill.backfill_by_week(spark, table(spark, tables_dir, "market_raw"),
                                     output_path(spark, "backfilled_snapshots", output_dir),
                                     output_path(spark, "backfill_log", output_dir))


def cross_table_check_report(spark, tables_dir, error_limits: dict[str, int] | None = None,
                             output_dir: str | None = None, fail_on_error: bool = False):
    """Row, key, relationship, row-count and table-diff checks graded by their own numbers and limits."""
    report = market_checks.cross_table_checks(
        staged(spark, tables_dir, reused=True), table(spark, tables_dir, "market_raw"),
        table(spark, tables_dir, "coin_profiles"), table(spark, tables_dir, "daily_quote_archive"),
        output_path(spark, "cross_table_failures", output_dir), error_limits or {})
    if fail_on_error:
        raise_on_error(report)
    return report


# Price series.

def complete_price_history(spark, tables_dir):
    """One price per coin and day without gaps: staged, from the archive, or carried forward."""
    return prices.complete_price_history(staged(spark, tables_dir), table(spark, tables_dir, "daily_quote_archive"))


def daily_price_candles(spark, tables_dir):
    """Open, high, low and close of each coin per day over all raw quotes."""
    return prices.daily_price_candles(table(spark, tables_dir, "market_raw"))


def coin_risk_profile(spark, tables_dir):
    """Per coin: total return, volatility and the deepest fall from an earlier peak."""
    return prices.coin_risk_profile(staged(spark, tables_dir))


def market_index_daily(spark, tables_dir):
    """A daily market index, weighted by market cap, that entering and leaving coins don't move."""
    return prices.market_index_daily(staged(spark, tables_dir))


# Checks and audits on staging rows.

def price_within_daily_range(spark, tables_dir):
    """Snapshots whose price lies outside the day's low-high band; NULL passes."""
    return analytics.price_within_daily_range(staged(spark, tables_dir))


def constant_price_coins(spark, tables_dir):
    """Coins with exactly one distinct non-NULL price across all their days."""
    return analytics.constant_price_coins(staged(spark, tables_dir))


def coins_without_rank(spark, tables_dir):
    """Coins that never carry a market-cap rank."""
    return analytics.coins_without_rank(staged(spark, tables_dir))


def change_fill_rate_by_day(spark, tables_dir):
    """Days whose share of snapshots with a 24-hour change is outside the bounds."""
    return analytics.change_fill_rate_by_day(staged(spark, tables_dir))


def snapshot_day_sequence(spark, tables_dir):
    """Staged days that do not follow the coin's previous staged day by one day."""
    return analytics.snapshot_day_sequence(staged(spark, tables_dir))


def stale_coins(spark, tables_dir, as_of: dt.datetime = dt.datetime(2026, 4, 1)):
    """Coins whose newest quote update is older than ``as_of`` minus ``days``."""
    return analytics.stale_coins(staged(spark, tables_dir), as_of)


def missing_rank_positions(spark, tables_dir):
    """Per staged day, the rank positions 1..``top`` that no coin holds."""
    return analytics.missing_rank_positions(staged(spark, tables_dir, reused=True))


def unprofiled_coins(spark, tables_dir):
    """Staged snapshots from ``since`` whose coin has no active profile."""
    return analytics.unprofiled_coins(staged(spark, tables_dir), table(spark, tables_dir, "coin_profiles"))


def staging_rowcount_vs_archive(spark, tables_dir):
    """Rows per day in staging against the archive, days from either side kept."""
    return analytics.staging_rowcount_vs_archive(staged(spark, tables_dir),
                                                 table(spark, tables_dir, "daily_quote_archive"))


def staging_fewer_than_raw(spark, tables_dir):
    """Per ingestion day, whether staging holds strictly fewer rows than raw."""
    return analytics.staging_fewer_than_raw(staged(spark, tables_dir), table(spark, tables_dir, "market_raw"))


def staging_key_uniqueness(spark, tables_dir):
    """Surrogate keys that occur more than once in the staging rows (should be none)."""
    return analytics.staging_key_uniqueness(staged(spark, tables_dir))


def coin_price_jumps(spark, tables_dir, threshold_pct: float = 50.0):
    """Staged days whose price moved more than ``threshold_pct`` from the coin's previous staged day."""
    return analytics.coin_price_jumps(staged(spark, tables_dir), threshold_pct)


def latest_snapshot_per_coin(spark, tables_dir):
    """Each coin's most recent staged snapshot (one whole row per coin)."""
    return analytics.latest_snapshot_per_coin(staged(spark, tables_dir))


def market_concentration_daily(spark, tables_dir):
    """Per day: coins, share of the ``top`` largest caps (ties included), and the leader."""
    return analytics.market_concentration_daily(marts.market_dominance(staged(spark, tables_dir, reused=True)))


def category_dominance_daily(spark, tables_dir):
    """Per day and profile category slug: coins, their market cap and share of the day."""
    return analytics.category_dominance_daily(staged(spark, tables_dir, reused=True), table(spark, tables_dir, "coin_profiles"))


def coin_venue_coverage(spark, tables_dir):
    """Per staged coin-day: listings open that day and distinct venues among them."""
    return analytics.coin_venue_coverage(staged(spark, tables_dir), table(spark, tables_dir, "venue_listings"))


def coin_day_coverage(spark, tables_dir, start: str = "2026-01-01", end: str = "2026-04-01"):
    """Calendar days inside each coin's staged period on which it has no snapshot."""
    return analytics.coin_day_coverage(staged(spark, tables_dir, reused=True), analytics.calendar_days(spark, start, end))


def price_change_histogram(spark, tables_dir):
    """Daily counts per equal-width bucket of 24-hour change, with under- and overflow."""
    return analytics.price_change_histogram(staged(spark, tables_dir))


def safe_market_ratios(spark, tables_dir):
    """NULL-safe derived ratios and sums from the daily summary."""
    return analytics.safe_market_ratios(marts.daily_market_summary(staged(spark, tables_dir)))


def unpivot_daily_metrics(spark, tables_dir):
    """The daily summary as ``(report_date, coin_id, field_name, value)``, value DOUBLE."""
    return analytics.unpivot_daily_metrics(marts.daily_market_summary(staged(spark, tables_dir)))


def archive_equality(spark, tables_dir):
    """Distinct ``(coin_id, quote_date, rank)`` rows found in only one of staging and archive."""
    return analytics.archive_equality(staged(spark, tables_dir), table(spark, tables_dir, "daily_quote_archive"))


def coin_cardinality_match(spark, tables_dir):
    """Coin frequency pairs that differ between staging and the archive."""
    return analytics.coin_cardinality_match(staged(spark, tables_dir),
                                            table(spark, tables_dir, "daily_quote_archive"))


def rank_matches_archive(spark, tables_dir):
    """Staged coin-days whose rank differs, NULL-safely, from the archived rank."""
    return analytics.rank_matches_archive(staged(spark, tables_dir), table(spark, tables_dir, "daily_quote_archive"))


def union_archive_and_staging(spark, tables_dir):
    """The archive and the staged snapshots stacked by column name, tagged by source."""
    return analytics.union_archive_and_staging(table(spark, tables_dir, "daily_quote_archive"),
                                               staged(spark, tables_dir))


# Reference-table audits and reshaping.

def shared_symbols(spark, tables_dir):
    """Ticker symbols used by more than one profile, compared exactly."""
    return analytics.shared_symbols(table(spark, tables_dir, "coin_profiles"))


def unknown_listing_status(spark, tables_dir):
    """Listing status values outside the accepted set, with their counts."""
    return analytics.unknown_listing_status(table(spark, tables_dir, "venue_listings"))


def forbidden_quote_assets(spark, tables_dir):
    """The forbidden quote assets that occur at least once."""
    return analytics.forbidden_quote_assets(table(spark, tables_dir, "venue_listings"))


def blank_descriptions(spark, tables_dir):
    """Profiles whose description is empty or only spaces."""
    return analytics.blank_descriptions(table(spark, tables_dir, "coin_profiles"))


def duplicate_archive_quotes(spark, tables_dir):
    """Coin-days exported more than once."""
    return analytics.duplicate_archive_quotes(table(spark, tables_dir, "daily_quote_archive"))


def orphan_listing_venues(spark, tables_dir):
    """Listings (with a status) whose venue is missing from the venue list."""
    return analytics.orphan_listing_venues(table(spark, tables_dir, "venue_listings"),
                                           table(spark, tables_dir, "exchange_venues"))


def overlapping_listings(spark, tables_dir):
    """Listing periods of a coin on a venue that are empty or overlap the next one."""
    return analytics.overlapping_listings(table(spark, tables_dir, "venue_listings"))


def homepage_hosts(spark, tables_dir):
    """Profiles per homepage host (text rules; NULL one value)."""
    return analytics.homepage_hosts(table(spark, tables_dir, "coin_profiles"))


def nearest_venue(spark, tables_dir):
    """For each usable venue, the closest other venue (ties to the smaller id) and the distance."""
    return analytics.nearest_venue(table(spark, tables_dir, "exchange_venues"))


def select_all_except(spark, tables_dir):
    """Coin profiles without description and update time, columns prefixed ``profile_``."""
    return analytics.select_profile_columns(table(spark, tables_dir, "coin_profiles"))


def blank_to_null(spark, tables_dir):
    """Coin profiles with every empty text value turned into NULL."""
    return analytics.blank_profile_text_to_null(table(spark, tables_dir, "coin_profiles"))


def pivot_quote_assets(spark, tables_dir):
    """One row per coin with a listing count per quote asset (0 when none)."""
    return analytics.pivot_quote_assets(table(spark, tables_dir, "venue_listings"))


def algorithm_choices_or_default(spark, tables_dir, default: tuple[str, ...] = ("SHA-256", "Scrypt")):
    """Hashing algorithms to choose from, most used first: of active, future and retired profiles.

    The retired ones may have no table. Requests without any profile get the default list.
    """
    profiles = table(spark, tables_dir, "coin_profiles")
    requests = {"active": (profiles, "is_active"), "future": (profiles, "genesis_date > DATE'2100-01-01'"),
                "missing": (table_or_none(spark, tables_dir, "retired_coin_profiles"), None)}
    parts = [ranked_values(source, "hashing_algorithm", default, where, name="algorithm")
             .select(F.lit(request).alias("request"), "position", "algorithm") for request, (source, where) in requests.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def category_value_counts(spark, tables_dir):
    """Distinct categories by use, with a 1-based position (count desc, value asc, NULL first)."""
    return analytics.category_value_counts(table(spark, tables_dir, "coin_profiles"))


def category_slugs(spark, tables_dir):
    """Each distinct category with its slug and number of profiles."""
    return analytics.category_slugs(table(spark, tables_dir, "coin_profiles"))


def listing_surrogate_keys(spark, tables_dir):
    """A hashed key per listing over coin, venue and period; NULLs as empty text."""
    return analytics.listing_surrogate_keys(table(spark, tables_dir, "venue_listings"))


def request_url_parts(spark, tables_dir):
    """Host, path and paging parameters of each saved request URL."""
    return analytics.request_url_parts(table(spark, tables_dir, "api_responses"))


# Raw landing table.

def verify_recent_load(spark, tables_dir, as_of: dt.datetime = dt.datetime(2026, 3, 31, 12),
                       fail_on_error: bool = False):
    """All raw rows, those stamped in the hour before ``as_of``, and whether any landed.

    With ``fail_on_error`` a load that did not land raises instead.
    """
    report = rules.recent_load(table(spark, tables_dir, "market_raw"), "ingestion_timestamp", as_of)
    if fail_on_error and not report.first()["passed"]:
        raise RuntimeError(f"no raw rows landed in the hour before {as_of}")
    return report


def raw_source_freshness(spark, tables_dir, as_of: dt.datetime = dt.datetime(2026, 4, 1, 12),
                         fail_on_error: bool = False):
    """The newest raw load's age at ``as_of``, graded pass, warn (over 24 h) or error (over 48 h).

    With ``fail_on_error`` an ``error`` grade raises instead.
    """
    report = rules.source_freshness(table(spark, tables_dir, "market_raw"), "ingestion_timestamp", as_of)
    if fail_on_error and report.first()["status"] == "error":
        raise RuntimeError(f"raw table is stale at {as_of}")
    return report


def rows_per_load(spark, tables_dir):
    """Raw rows per load, grouping by the table's first two columns by position."""
    return analytics.rows_per_load(table(spark, tables_dir, "market_raw"))


def raw_duplicate_rows(spark, tables_dir):
    """Raw rows appended more than once, identical in every column."""
    return analytics.raw_duplicate_rows(table(spark, tables_dir, "market_raw"))


def payload_key_profile(spark, tables_dir):
    """Top-level payload keys: rows having them, rows where they are null, first and last seen."""
    return analytics.payload_key_profile(table(spark, tables_dir, "market_raw"))


def unreadable_payload_values(spark, tables_dir, output_dir: str | None = None):
    """Unreadable payload values, written to a quarantine table."""
    path = output_path(spark, "payload_quarantine", output_dir)
    return publish(analytics.unreadable_payload_values(table(spark, tables_dir, "market_raw")), path)


def load_report_per_file(spark, tables_dir):
    """Per staged file: all lines, loaded, rejected and blank; loaded + rejected + blank = lines."""
    return load_report(table(spark, tables_dir, "landing_lines"))


def api_response_report(spark, tables_dir):
    """One row: responses seen, successful, rejected as unparseable, and empty."""
    return response_parse_report(table(spark, tables_dir, "api_responses"))


def landing_delivery_gaps(spark, tables_dir):
    """Days for which no landing file was delivered, with the files on either side of each gap."""
    return coins.landing_delivery_gaps(table(spark, tables_dir, "landing_lines"))


# Coins across sources.

def coin_registry(spark, tables_dir):
    """Every coin that any source knows, with a gap-free number and the days it was quoted."""
    others = (table(spark, tables_dir, name) for name in ("coin_profiles", "venue_listings", "daily_quote_archive"))
    return coins.coin_registry(staged(spark, tables_dir), *others)


def archive_price_reconciliation(spark, tables_dir):
    """Archived closes against the raw quotes that were newest when they were exported."""
    return coins.archive_price_reconciliation(table(spark, tables_dir, "daily_quote_archive"),
                                              table(spark, tables_dir, "market_raw"))


def venue_listing_history(spark, tables_dir):
    """Per coin and day, the venues that open and close listings of it."""
    return coins.venue_listing_history(table(spark, tables_dir, "venue_listings"))
