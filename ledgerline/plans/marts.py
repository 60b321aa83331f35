"""Market marts built from the staging rows.

* :func:`daily_market_summary` adds a price range and the share of the
  maximum supply in circulation; nothing is aggregated, so it needs no
  shuffle.
* :func:`market_dominance` gives each coin's share of the day's tracked
  market cap: a grouped sum with a map-side partial step, joined back on the
  day. The per-day totals hold one row per day, a bound independent of the
  row count, so they are broadcast; a window sum would instead shuffle every
  row by day.
* :func:`top_movers_daily` ranks each day's coins by 24-hour change in both
  directions by counting; :func:`top_gainers` and :func:`top_losers` keep
  the top five, ties included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import ranks_by_counting

SUMMARY_COLUMNS = [
    "report_date", "coin_id", "symbol", "coin_name", "current_price_usd", "high_24h_usd",
    "low_24h_usd", "price_range_usd", "price_change_24h_usd", "price_change_pct_24h",
    "market_cap_usd", "market_cap_rank", "total_volume_usd", "circulating_supply",
    "total_supply", "max_supply", "pct_supply_in_circulation",
]
DOMINANCE_COLUMNS = [
    "report_date", "coin_id", "symbol", "coin_name", "market_cap_usd", "market_cap_rank",
    "total_market_cap_usd", "market_dominance_pct",
]
MOVERS_COLUMNS = [
    "report_date", "coin_id", "symbol", "coin_name", "current_price_usd", "price_change_pct_24h",
    "total_volume_usd", "market_cap_usd", "market_cap_rank", "rank_by_gain", "rank_by_loss",
]

# The movers as a view over the staging table: the rows of `top_movers_daily`.
MOVERS_VIEW = """
SELECT CAST(ingestion_date AS DATE) AS report_date, coin_id, symbol, coin_name, current_price_usd,
       price_change_pct_24h, total_volume_usd, market_cap_usd, market_cap_rank,
       CAST(RANK() OVER (PARTITION BY ingestion_date ORDER BY price_change_pct_24h DESC) AS BIGINT) AS rank_by_gain,
       CAST(RANK() OVER (PARTITION BY ingestion_date ORDER BY price_change_pct_24h) AS BIGINT) AS rank_by_loss
FROM {table}
WHERE price_change_pct_24h IS NOT NULL
"""


def daily_market_summary(staged: DataFrame) -> DataFrame:
    """One row per staged row with ``price_range_usd`` and ``pct_supply_in_circulation``.

    The range is high minus low (NULL-propagating, negative when high is
    below low). The supply share is ``circulating / max * 100`` rounded to 2
    places, only when the maximum supply is positive, and not capped.
    """
    pct = F.when(F.col("max_supply") > 0,
                 F.round(F.col("circulating_supply") / F.col("max_supply") * 100, 2))
    return staged.select(
        F.col("ingestion_date").alias("report_date"), "coin_id", "symbol", "coin_name",
        "current_price_usd", "high_24h_usd", "low_24h_usd",
        (F.col("high_24h_usd") - F.col("low_24h_usd")).alias("price_range_usd"),
        "price_change_24h_usd", "price_change_pct_24h", "market_cap_usd", "market_cap_rank",
        "total_volume_usd", "circulating_supply", "total_supply", "max_supply",
        pct.alias("pct_supply_in_circulation"),
    )


def daily_totals(staged: DataFrame) -> DataFrame:
    """Sum of ``market_cap_usd`` per ingestion day (NULLs ignored; NULL if all are)."""
    return staged.groupBy("ingestion_date").agg(F.sum("market_cap_usd").alias("total_market_cap_usd"))


def market_dominance(staged: DataFrame) -> DataFrame:
    """Each coin's share of its day's total market cap, in percent to 4 places.

    NULL when the coin's cap is NULL or the day's total is 0 or NULL. Rows
    with a NULL day drop out of the join, as they have no day total.
    """
    # One row per day: a size bound that holds at any volume, so broadcast.
    totals = F.broadcast(daily_totals(staged))
    joined = staged.join(totals, on="ingestion_date", how="inner")
    share = F.round(F.try_divide(F.col("market_cap_usd"), F.col("total_market_cap_usd")) * 100, 4)
    return joined.select(
        F.col("ingestion_date").alias("report_date"), "coin_id", "symbol", "coin_name",
        "market_cap_usd", "market_cap_rank", "total_market_cap_usd",
        share.alias("market_dominance_pct"),
    )


def sorted_for_storage(dominance: DataFrame) -> DataFrame:
    """Dominance rows in storage order: by day, then market-cap rank (NULL last)."""
    return dominance.orderBy(F.col("report_date").asc_nulls_last(),
                             F.col("market_cap_rank").asc_nulls_last())


def top_movers_daily(staged: DataFrame) -> DataFrame:
    """Every coin with a 24-hour change, ranked by gain and by loss within its day.

    Rows without a change are removed before ranking; ties share a rank and
    leave gaps. Ranks are counted rather than windowed over whole days (see
    :func:`ledgerline.operators.ranking.ranks_by_counting`), so a day with
    an outsized share of the rows is still split across many tasks.
    """
    movers = staged.where(F.col("price_change_pct_24h").isNotNull()).select(
        F.col("ingestion_date").alias("report_date"), "coin_id", "symbol", "coin_name",
        "current_price_usd", "price_change_pct_24h", "total_volume_usd", "market_cap_usd",
        "market_cap_rank")
    ranked = ranks_by_counting(movers, ["report_date"], "price_change_pct_24h",
                               {"rank_by_gain": True, "rank_by_loss": False}, buckets=128)
    return ranked.select(*MOVERS_COLUMNS)


def top_gainers(movers: DataFrame, k: int = 5) -> DataFrame:
    """Movers with ``rank_by_gain <= k``; ties can give more than k rows a day."""
    return movers.where(F.col("rank_by_gain") <= k)


def top_losers(movers: DataFrame, k: int = 5) -> DataFrame:
    """Movers with ``rank_by_loss <= k``; ties can give more than k rows a day."""
    return movers.where(F.col("rank_by_loss") <= k)


def top_dominant(dominance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most dominant coin-days.

    Ordered by share descending with NULL first, then day ascending, then
    coin ascending with NULL first. ``orderBy().limit()`` is planned as a
    per-partition top-k merged on one task, so only ``k`` rows per partition
    move.
    """
    return dominance.orderBy(F.col("market_dominance_pct").desc_nulls_first(),
                             F.col("report_date").asc_nulls_first(),
                             F.col("coin_id").asc_nulls_first()).limit(k)
