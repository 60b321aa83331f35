"""Market analytics and audits built on the staging rows and reference tables.

Each function takes DataFrames and returns a DataFrame; the job wrappers in
:mod:`ledgerline.plans.jobs` read the tables and pass them in.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.checks import rules
from ledgerline.functions.columns import (
    degrees_to_radians,
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
    slugify,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
)
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.ranking import column_values, keep_greatest
from ledgerline.operators.reshape import (
    blank_strings_to_null,
    date_spine,
    group_by_position,
    pivot,
    select_all_except,
    union_relations,
    unpivot,
)
from ledgerline.plans.staging import PAYLOAD_FIELDS, field_value, parse_payloads, readable

# Accepted listing status values, compared exactly.
LISTING_STATUSES = ["active", "delisted", "suspended"]
# Quote assets that must not appear in listings, compared exactly.
FORBIDDEN_QUOTE_ASSETS = ["BTC-like", "ETH-like"]
# Quote assets pivoted into count columns, in output order.
PIVOT_QUOTE_ASSETS = ["USD", "USDT", "USDC", "EUR"]
# Upper bound standing in for an open-ended listing period.
OPEN_LISTING_END = dt.date(2099, 12, 31)


# Checks on staging rows.

def price_within_daily_range(staged: DataFrame) -> DataFrame:
    """Snapshots whose price lies outside the day's low-high band; NULL passes."""
    bad = rules.expression_is_true(
        staged, "low_24h_usd <= current_price_usd AND current_price_usd <= high_24h_usd")
    return bad.select("surrogate_key", "coin_id", "ingestion_date", "current_price_usd",
                      "low_24h_usd", "high_24h_usd")


def constant_price_coins(staged: DataFrame) -> DataFrame:
    """Coins with exactly one distinct non-NULL price across all their days."""
    return rules.not_constant(staged, "current_price_usd", ["coin_id"]).select("coin_id", "rows")


def coins_without_rank(staged: DataFrame) -> DataFrame:
    """Coins that never carry a market-cap rank."""
    return rules.at_least_one(staged, "market_cap_rank", ["coin_id"]).select("coin_id", "rows")


def change_fill_rate_by_day(staged: DataFrame, at_least: float = 0.99, at_most: float = 1.0) -> DataFrame:
    """Days whose share of snapshots with a 24-hour change is outside the bounds."""
    return rules.not_null_proportion(staged, "price_change_pct_24h", at_least, at_most,
                                     ["ingestion_date"]).select("ingestion_date", "not_null_proportion")


def snapshot_day_sequence(staged: DataFrame) -> DataFrame:
    """Staged days that do not follow the coin's previous staged day by one day."""
    kept = staged.where(F.col("coin_id").isNotNull()).select("coin_id", "ingestion_date")
    bad = rules.sequential_values(kept, "ingestion_date", 1, "day", ["coin_id"],
                                  previous_name="previous_date")
    return bad.select("coin_id", "ingestion_date", "previous_date")


def stale_coins(staged: DataFrame, as_of: dt.datetime, days: int = 2) -> DataFrame:
    """Coins whose newest quote update is older than ``as_of`` minus ``days``."""
    return rules.recency(staged, "coin_last_updated_at", "day", days, as_of, group_by=["coin_id"]) \
        .select("coin_id", "most_recent", "threshold")


def missing_rank_positions(staged: DataFrame, top: int = 100) -> DataFrame:
    """Per staged day, the rank positions 1..``top`` that no coin holds.

    Each day expands into its ``top`` positions with ``sequence`` (no join),
    and the held positions are removed with an anti join.
    """
    days = staged.select("ingestion_date").where(F.col("ingestion_date").isNotNull()).distinct()
    grid = days.select("ingestion_date",
                       F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(top).cast("bigint"))).alias("missing_rank"))
    held = (staged.where(F.col("market_cap_rank").between(1, top))
            .select("ingestion_date", F.col("market_cap_rank").alias("missing_rank")).distinct())
    return grid.join(held, ["ingestion_date", "missing_rank"], "left_anti")


def unprofiled_coins(staged: DataFrame, profiles: DataFrame, since: str = "2026-03-01") -> DataFrame:
    """Staged snapshots from ``since`` whose coin has no active profile."""
    bad = rules.relationships_where(staged, "coin_id", profiles, "coin_id",
                                    from_condition=F.col("ingestion_date") >= F.lit(since).cast("date"),
                                    to_condition=F.col("is_active") == F.lit(True))
    return bad.select("coin_id", "ingestion_date")


def staging_rowcount_vs_archive(staged: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows per day in staging against the archive, days from either side kept."""
    a = staged.select(F.col("ingestion_date").alias("day"))
    b = archive.select(F.col("quote_date").alias("day"))
    out = rules.equal_rowcount(a, b, ["day"], ["day_a"], ["day_b"])
    return out.select("day_a", "day_b", "count_a", "count_b", "diff_count")


def staging_fewer_than_raw(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ingestion day, whether staging holds strictly fewer rows than raw."""
    a = staged.select(F.col("ingestion_date").alias("day"))
    b = raw.select(F.to_date("ingestion_timestamp").alias("day"))
    out = rules.fewer_rows_than(a, b, ["day"], ["day_a"], ["day_b"])
    return out.select("day_a", "day_b", "count_our_model", "count_comparison_model", "row_count_delta")


def staging_key_uniqueness(staged: DataFrame) -> DataFrame:
    """Surrogate keys that occur more than once in the staging rows (should be none)."""
    return rules.unique(staged, "surrogate_key", count_name="rows")


def coin_price_jumps(staged: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Staged days whose price moved more than ``threshold_pct`` from the coin's previous staged day.

    The window runs per coin over its staged days, so its size is bounded by
    the number of days, whatever the raw volume. A previous price of 0 or
    NULL gives no comparison.
    """
    kept = staged.where(F.col("coin_id").isNotNull()).select("coin_id", "ingestion_date", "current_price_usd")
    w = Window.partitionBy("coin_id").orderBy("ingestion_date")
    prev = kept.withColumn("previous_date", F.lag("ingestion_date").over(w)) \
        .withColumn("previous_price_usd", F.lag("current_price_usd").over(w))
    change = F.try_divide(F.col("current_price_usd") - F.col("previous_price_usd"),
                          F.abs(F.col("previous_price_usd"))) * 100
    out = prev.withColumn("change_pct", change)
    return out.where(F.abs(F.col("change_pct")) > F.lit(threshold_pct)).select(
        "coin_id", "ingestion_date", "previous_date", "previous_price_usd", "current_price_usd", "change_pct")


def latest_snapshot_per_coin(staged: DataFrame) -> DataFrame:
    """Each coin's most recent staged snapshot (one whole row per coin)."""
    cols = ["coin_id", "ingestion_date", "current_price_usd", "market_cap_usd", "market_cap_rank",
            "coin_last_updated_at"]
    return keep_greatest(staged.select(*cols), ["coin_id"], ["ingestion_date"])


def market_concentration_daily(dominance: DataFrame, top: int = 10) -> DataFrame:
    """Per day: coins, share of the ``top`` largest caps (ties included), and the leader.

    The top rows come from a rank filter, which Spark limits per partition
    before the shuffle; the leader is the minimum of ``(-cap, coin_id)``, an
    ordinary aggregate. Both are joined on the day, one row per side.
    """
    capped = dominance.where(F.col("market_cap_usd").isNotNull())
    w = Window.partitionBy("report_date").orderBy(F.col("market_cap_usd").desc())
    top_rows = capped.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") <= top)
    top_sum = top_rows.groupBy("report_date").agg(F.sum("market_cap_usd").alias("__top_sum"))
    leader = F.min(F.when(F.col("market_cap_usd").isNotNull(),
                          F.struct((-F.col("market_cap_usd")).alias("neg_cap"), F.col("coin_id"),
                                   F.col("market_dominance_pct"))))
    per_day = dominance.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("coins"), F.max("total_market_cap_usd").alias("__total"),
        leader.alias("__leader"))
    joined = per_day.join(F.broadcast(top_sum), "report_date", "left")  # one row per day
    return joined.select(
        "report_date", "coins",
        (F.try_divide(F.col("__top_sum"), F.col("__total")) * 100).alias("top_ten_share_pct"),
        F.col("__leader.coin_id").alias("leader_coin_id"),
        F.col("__leader.market_dominance_pct").alias("leader_dominance_pct"))


def category_dominance_daily(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per day and profile category slug: coins, their market cap and share of the day."""
    prof = profiles.select(F.col("coin_id").alias("__pid"), slugify("category").alias("category_slug"))
    rows = staged.join(prof, staged["coin_id"] == prof["__pid"], "left").select(
        "ingestion_date", "category_slug", "market_cap_usd")
    per = rows.groupBy("ingestion_date", "category_slug").agg(
        F.count(F.lit(1)).alias("coins"), F.sum("market_cap_usd").alias("market_cap_usd"))
    day = per.groupBy("ingestion_date").agg(F.sum("market_cap_usd").alias("__day_total"))
    out = per.join(F.broadcast(day), "ingestion_date", "left")  # one row per day
    share = F.round(F.try_divide(F.col("market_cap_usd"), F.col("__day_total")) * 100, 4)
    return out.select("ingestion_date", "category_slug", "coins", "market_cap_usd", share.alias("share_pct"))


def _open_count_events(periods: DataFrame, start: str, end: str) -> DataFrame:
    """``+1`` at each non-empty period's start and ``-1`` at its end (none while open)."""
    live = periods.where(F.col(end).isNull() | (F.col(start) < F.col(end)))
    starts = live.select("coin_id", F.col(start).alias("d"), F.lit(1).alias("delta"))
    ends = live.where(F.col(end).isNotNull()).select("coin_id", F.col(end).alias("d"), F.lit(-1).alias("delta"))
    return starts.unionByName(ends)


def _merged_venue_periods(listings: DataFrame) -> DataFrame:
    """Each coin's listing periods on one venue merged into disjoint islands.

    Gaps-and-islands within ``(coin_id, venue_id)``: a period opens a new
    island when it starts after every earlier period of the pair has ended.
    """
    live = listings.where(F.col("listed_until").isNull() | (F.col("listed_from") < F.col("listed_until")))
    far = F.lit("9999-12-31").cast("date")
    w = Window.partitionBy("coin_id", "venue_id").orderBy("listed_from", "listing_id")
    reach = F.max(F.coalesce("listed_until", far)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = live.withColumn("__new", F.when(reach.isNull() | (F.col("listed_from") > reach), 1).otherwise(0))
    islands = marked.withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("coin_id", "venue_id", "__island").agg(
        F.min("listed_from").alias("island_from"), F.max(F.coalesce("listed_until", far)).alias("__until"))
    return merged.select("coin_id", "island_from",
                         F.when(F.col("__until") == far, F.lit(None).cast("date")).otherwise(F.col("__until"))
                         .alias("island_until"))


def coin_venue_coverage(staged: DataFrame, listings: DataFrame) -> DataFrame:
    """Per staged coin-day: listings open that day and distinct venues among them.

    A listing is open on day d when ``listed_from <= d`` and it is not yet
    ended (``d < listed_until``). Rather than pairing each coin-day with each
    listing, both counts come from a sweep: every non-empty period adds +1
    at its start and -1 at its end, and the running sum over a coin's days,
    read at each staged day, is the number open. Venues are counted the same
    way over each venue's periods merged into disjoint islands. The sweep's
    window holds one coin's staged days and period bounds, not its raw rows.
    """
    days = staged.where(F.col("coin_id").isNotNull()).select("coin_id", F.col("ingestion_date").alias("d"))
    lst = listings.where(F.col("coin_id").isNotNull())
    listing_events = _open_count_events(lst, "listed_from", "listed_until")
    venue_events = _open_count_events(_merged_venue_periods(lst), "island_from", "island_until")
    events = (listing_events.select("coin_id", "d", F.col("delta").alias("dl"), F.lit(0).alias("dv"))
              .unionByName(venue_events.select("coin_id", "d", F.lit(0).alias("dl"), F.col("delta").alias("dv")))
              .groupBy("coin_id", "d").agg(F.sum("dl").alias("dl"), F.sum("dv").alias("dv"))
              .withColumn("__query", F.lit(0)))
    queries = days.select("coin_id", "d", F.lit(0).alias("dl"), F.lit(0).alias("dv"), F.lit(1).alias("__query"))
    sweep = Window.partitionBy("coin_id").orderBy("d", "__query").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.unionByName(queries).select(
        "coin_id", "d", "__query", F.sum("dl").over(sweep).alias("open_listings"),
        F.sum("dv").over(sweep).alias("open_venues"))
    return swept.where(F.col("__query") == 1).select(
        "coin_id", F.col("d").alias("ingestion_date"), F.col("open_listings").cast("bigint").alias("open_listings"),
        F.col("open_venues").cast("bigint").alias("open_venues"))


def coin_day_coverage(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days inside each coin's staged period on which it has no snapshot.

    Each coin's period expands with ``sequence`` and is intersected with the
    calendar (a semi join on a table sized by its bounds, not by the data).
    """
    s = staged.where(F.col("coin_id").isNotNull()).select("coin_id", "ingestion_date")
    spans = s.groupBy("coin_id").agg(F.min("ingestion_date").alias("__lo"), F.max("ingestion_date").alias("__hi"))
    days = spans.select("coin_id", F.explode(F.sequence("__lo", "__hi")).alias("missing_date"))
    cal = calendar.select(F.col(calendar.columns[0]).alias("missing_date"))
    in_cal = days.join(cal, "missing_date", "left_semi")
    held = s.select("coin_id", F.col("ingestion_date").alias("missing_date")).distinct()
    return in_cal.join(held, ["coin_id", "missing_date"], "left_anti").select("coin_id", "missing_date")


def price_change_histogram(staged: DataFrame, lo: float = -20.0, hi: float = 20.0,
                           buckets: int = 8) -> DataFrame:
    """Daily counts per equal-width bucket of 24-hour change, with under- and overflow."""
    kept = staged.where(F.col("price_change_pct_24h").isNotNull())
    b = width_bucket("price_change_pct_24h", lo, hi, buckets).cast("bigint").alias("bucket")
    return kept.groupBy("ingestion_date", b).agg(F.count(F.lit(1)).alias("coins"))


def safe_market_ratios(summary: DataFrame) -> DataFrame:
    """NULL-safe derived ratios and sums from the daily summary."""
    return summary.select(
        "report_date", "coin_id",
        safe_divide("total_volume_usd", "market_cap_usd").alias("volume_to_cap"),
        safe_subtract(["max_supply", "circulating_supply"]).cast("double").alias("unissued_supply"),
        safe_add(["high_24h_usd", "low_24h_usd", "current_price_usd"]).cast("double").alias("price_band_total"))


def unpivot_daily_metrics(summary: DataFrame) -> DataFrame:
    """The daily summary as ``(report_date, coin_id, field_name, value)``, value DOUBLE."""
    return unpivot(summary, cast_to="double", exclude=["report_date", "coin_id"],
                   remove=["symbol", "coin_name"])


def archive_equality(staged: DataFrame, archive: DataFrame, until: str = "2026-03-16") -> DataFrame:
    """Distinct ``(coin_id, quote_date, rank)`` rows found in only one of staging and archive."""
    a = staged.where(F.col("ingestion_date") <= F.lit(until).cast("date")).select(
        "coin_id", F.col("ingestion_date").alias("quote_date"), F.col("market_cap_rank").alias("rank"))
    b = archive.select("coin_id", "quote_date", F.col("rank").cast("bigint").alias("rank"))
    return rules.equality(a, b, compare_columns=["coin_id", "quote_date", "rank"])


def coin_cardinality_match(staged: DataFrame, archive: DataFrame) -> DataFrame:
    """Coin frequency pairs that differ between staging and the archive."""
    return rules.cardinality_equality(staged, "coin_id", archive, "coin_id")


def rank_matches_archive(staged: DataFrame, archive: DataFrame) -> DataFrame:
    """Staged coin-days whose rank differs, NULL-safely, from the archived rank."""
    s = staged.select("coin_id", F.col("ingestion_date").alias("report_date"),
                      F.col("market_cap_rank").alias("actual"))
    a = archive.select(F.col("coin_id").alias("__acoin"), F.col("quote_date").alias("__adate"),
                       F.col("rank").cast("bigint").alias("expected"))
    pairs = s.join(a, (s["coin_id"] == a["__acoin"]) & (s["report_date"] == a["__adate"]), "inner")
    return rules.assert_equal(pairs, "actual", "expected").select("coin_id", "report_date", "actual", "expected")


def union_archive_and_staging(archive: DataFrame, staged: DataFrame) -> DataFrame:
    """The archive and the staged snapshots stacked by column name, tagged by source."""
    t = staged.select("coin_id", F.col("ingestion_date").alias("quote_date"),
                      F.col("total_volume_usd").alias("volume_24h"), "market_cap_rank", "current_price_usd")
    return union_relations([("daily_quote_archive", archive), ("stg_market_snapshots", t)])


# Reference-table audits.

def shared_symbols(profiles: DataFrame) -> DataFrame:
    """Ticker symbols used by more than one profile, compared exactly."""
    return rules.unique(profiles, "symbol", count_name="rows")


def unknown_listing_status(listings: DataFrame) -> DataFrame:
    """Listing status values outside the accepted set, with their counts."""
    return rules.accepted_values(listings, "status", LISTING_STATUSES, count_name="rows")


def forbidden_quote_assets(listings: DataFrame) -> DataFrame:
    """The forbidden quote assets that occur at least once."""
    return rules.not_accepted_values(listings, "quote_asset", FORBIDDEN_QUOTE_ASSETS)


def blank_descriptions(profiles: DataFrame) -> DataFrame:
    """Profiles whose description is empty or only spaces."""
    return rules.not_empty_string(profiles, "description").select("coin_id", "description")


def duplicate_archive_quotes(archive: DataFrame) -> DataFrame:
    """Coin-days exported more than once."""
    return rules.unique_combination_of_columns(archive, ["coin_id", "quote_date"])


def orphan_listing_venues(listings: DataFrame, venues: DataFrame) -> DataFrame:
    """Listings (with a status) whose venue is missing from the venue list."""
    bad = rules.relationships_where(listings, "venue_id", venues, "venue_id",
                                    from_condition=F.col("status").isNotNull())
    return bad.select("listing_id", "venue_id")


def overlapping_listings(listings: DataFrame) -> DataFrame:
    """Listing periods of a coin on a venue that are empty or overlap the next one."""
    periods = listings.select(
        "listing_id", "coin_id", "venue_id", "listed_from",
        F.coalesce(F.col("listed_until"), F.lit(OPEN_LISTING_END)).alias("__upper"))
    bad = rules.mutually_exclusive_ranges(periods, "listed_from", "__upper", ["coin_id", "venue_id"],
                                          gaps="allowed", zero_length_range_allowed=False,
                                          tie_breakers=["listing_id"])
    return bad.select("listing_id", "coin_id", "venue_id", "lower_bound", "upper_bound",
                      "next_lower_bound", "lower_ok", "next_ok")


def homepage_hosts(profiles: DataFrame) -> DataFrame:
    """Profiles per homepage host (text rules; NULL one value)."""
    return profiles.groupBy(url_host("homepage_url").alias("host")).agg(F.count(F.lit(1)).alias("profiles"))


def category_value_counts(profiles: DataFrame) -> DataFrame:
    """Distinct categories by use, with a 1-based position (count desc, value asc, NULL first).

    The position is a global order over the distinct values, which are sorted
    in parallel, as free text may hold any number of them.
    """
    counts = number_rows(column_values(profiles, "category"), F.col("rows").desc(), F.col("category").asc_nulls_first())
    return counts.withColumn("position", (F.col("position") + 1).cast("int"))


def category_slugs(profiles: DataFrame) -> DataFrame:
    """Each distinct category with its slug and number of profiles."""
    counts = profiles.groupBy("category").agg(F.count(F.lit(1)).alias("profiles"))
    return counts.select("category", slugify("category").alias("slug"), "profiles")


def listing_surrogate_keys(listings: DataFrame) -> DataFrame:
    """A hashed key per listing over coin, venue and period; NULLs as empty text."""
    key = surrogate_key(["coin_id", "venue_id", "listed_from", "listed_until"], nulls_as_empty=True)
    return listings.select("listing_id", key.alias("listing_key"))


def pivot_quote_assets(listings: DataFrame) -> DataFrame:
    """One row per coin with a listing count per quote asset (0 when none)."""
    out = pivot(listings, ["coin_id"], "quote_asset", PIVOT_QUOTE_ASSETS)
    return out.select("coin_id", *[F.col(v.lower()).cast("bigint").alias(v.lower()) for v in PIVOT_QUOTE_ASSETS])


def select_profile_columns(profiles: DataFrame) -> DataFrame:
    """Coin profiles without description and update time, columns prefixed ``profile_``."""
    return select_all_except(profiles, ["DESCRIPTION", "Updated_At"], prefix="profile_")


def blank_profile_text_to_null(profiles: DataFrame) -> DataFrame:
    """Coin profiles with every empty text value turned into NULL."""
    return blank_strings_to_null(profiles)


def request_url_parts(responses: DataFrame) -> DataFrame:
    """Host, path and paging parameters of each saved request URL."""
    u = F.col("request_url")
    return responses.select("response_id", url_host(u).alias("url_host"), url_path(u).alias("url_path"),
                            url_parameter(u, "page").alias("page"),
                            url_parameter(u, "per_page").alias("per_page"))


def usable_venues(venues: DataFrame) -> DataFrame:
    """Venues with both coordinates known (a longitude of 0 is a real value)."""
    return venues.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "venue_id", "latitude", "longitude")


# The nearest-venue search starts with grid cells a quarter of the typical
# spacing of n points on the unit sphere, sqrt(4 pi / n), grows them eightfold
# per round, and ends with cells that put every venue in every neighbourhood.
NEAREST_FIRST_CELL_FRACTION = 0.25
NEAREST_CELL_GROWTH = 8.0
NEAREST_LAST_CELL = 4.0


def nearest_grid_levels(n: int) -> list[float]:
    """Cell sizes (chord lengths) tried in turn for ``n`` points."""
    size = NEAREST_FIRST_CELL_FRACTION * math.sqrt(4 * math.pi / max(n, 1))
    levels = []
    while size < 2.0:
        levels.append(size)
        size *= NEAREST_CELL_GROWTH
    return levels + [NEAREST_LAST_CELL]


def _unit_vectors(venues: DataFrame) -> DataFrame:
    lat, lon = degrees_to_radians("latitude"), degrees_to_radians("longitude")
    return venues.select("venue_id", "latitude", "longitude",
                         (F.cos(lat) * F.cos(lon)).alias("__x"), (F.cos(lat) * F.sin(lon)).alias("__y"),
                         F.sin(lat).alias("__z"))


def _cells(size: float):
    return [F.floor(F.col(f"__{axis}") / F.lit(size)).cast("long").alias(f"__c{axis}") for axis in "xyz"]


def nearest_venue(venues: DataFrame) -> DataFrame:
    """For each usable venue, the closest other venue (ties to the smaller id) and the distance.

    An exact search without pairing every venue with every other: venues
    become points on the unit sphere, bucketed into cubic grid cells; each
    venue is compared only with venues in its 27 neighbouring cells. When
    the best candidate's chord is within one cell size, no venue outside
    the neighbourhood can be as close, so the answer is final; the rest
    move to the next, coarser grid, and the last grid spans the sphere. The
    unresolved venues of each round are checkpointed, so the plan does not
    grow with the rounds.
    """
    points = _unit_vectors(usable_venues(venues))
    pending = points.select("venue_id")
    levels = nearest_grid_levels(points.count())
    found = []
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    neighbourhood = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                                 F.lit(dz).alias("dz")) for dx, dy, dz in offsets]))
    for i, size in enumerate(levels):
        last = i == len(levels) - 1
        data = points.select(F.col("venue_id").alias("other"), F.col("latitude").alias("__lat2"),
                             F.col("longitude").alias("__lon2"), *_cells(size))
        query = (points.join(pending, "venue_id", "left_semi")
                 .select("venue_id", "latitude", "longitude", *_cells(size), neighbourhood.alias("__o"))
                 .select("venue_id", "latitude", "longitude",
                         (F.col("__cx") + F.col("__o.dx")).alias("__cx"),
                         (F.col("__cy") + F.col("__o.dy")).alias("__cy"),
                         (F.col("__cz") + F.col("__o.dz")).alias("__cz")))
        pairs = query.join(data, ["__cx", "__cy", "__cz"]).where(F.col("venue_id") != F.col("other"))
        lat1, lat2 = degrees_to_radians("latitude"), degrees_to_radians("__lat2")
        lon1, lon2 = degrees_to_radians("longitude"), degrees_to_radians("__lon2")
        h = (F.pow(F.sin((lat2 - lat1) / 2), 2)
             + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
        scored = pairs.select("venue_id", "other",
                              haversine_distance("latitude", "longitude", "__lat2", "__lon2", unit="km")
                              .alias("distance_km"),
                              (2 * F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h))).alias("__chord"))
        best = (scored.groupBy("venue_id").agg(F.min(F.struct("distance_km", "other", "__chord")).alias("__b"))
                .checkpoint())
        certain = F.lit(True) if last else F.col("__b.__chord") <= F.lit(size * (1 - 1e-9))
        done = best.where(certain).select("venue_id", F.col("__b.other").alias("nearest_venue_id"),
                                          F.col("__b.distance_km").alias("distance_km"))
        found.append(done)
        if last:
            break
        pending = pending.join(done.select("venue_id"), "venue_id", "left_anti")
        if pending.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


# Raw-table profiling.

def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Top-level payload keys: rows having them, rows where they are null, first and last seen.

    Keys come from casting each parsed object to ``map<string, variant>``;
    the grouped aggregate is algebraic, so each map task forwards one row
    per key however hot the key is.
    """
    parsed = parse_payloads(raw)
    entries = parsed.select("ingestion_timestamp", F.explode(
        F.try_variant_get("payload", "$", "map<string,variant>")).alias("payload_key", "__value"))
    return entries.groupBy("payload_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.is_variant_null("__value")).alias("null_rows"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"))


# Payload keys checked by the quarantine, with their staging types.
QUARANTINE_FIELDS = [(key, kind) for _, key, kind in PAYLOAD_FIELDS if kind != "string"]


def unreadable_payload_values(raw: DataFrame) -> DataFrame:
    """One row per raw row and payload field whose value cannot be read as its type.

    Only payloads with an ``id`` key are checked; repeated raw rows are
    repeated. ``coin_id`` is the id when it is text; ``raw_value`` is the
    offending value as JSON text.
    """
    parsed = parse_payloads(raw)
    p = F.col("payload")
    with_id = parsed.where(field_value(p, "id").isNotNull())
    idv = field_value(p, "id")
    coin = F.when(F.schema_of_variant(idv) == F.lit("STRING"), F.variant_get(idv, "$", "string"))
    cells = F.array(*[F.struct(F.lit(key).alias("field"), readable(p, key, kind).alias("ok"),
                               F.to_json(field_value(p, key)).alias("raw_value"))
                      for key, kind in QUARANTINE_FIELDS])
    exploded = with_id.select("ingestion_timestamp", coin.alias("coin_id"), F.explode(cells).alias("c"))
    return exploded.where(~F.col("c.ok")).select("ingestion_timestamp", "coin_id", "c.field", "c.raw_value")


def rows_per_load(raw: DataFrame) -> DataFrame:
    """Raw rows per load, grouping by the table's first two columns by position."""
    return group_by_position(raw, 2, F.count(F.lit(1)).alias("rows"))


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows appended more than once, identical in every column."""
    return rules.unique_combination_of_columns(
        raw.select("ingestion_timestamp", "source_api", "raw_payload"),
        ["ingestion_timestamp", "source_api", "raw_payload"], count_name="copies")


def calendar_days(spark, start: str, end: str) -> DataFrame:
    """Every date from ``start`` up to but excluding ``end``."""
    return date_spine(spark, "day", dt.date.fromisoformat(start), dt.date.fromisoformat(end))
