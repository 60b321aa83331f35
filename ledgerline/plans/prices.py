"""Price series of coins: gap-free history, candles, risk and a market index.

All but the candles read the staging table, which holds one row per coin and day, so
a window over one coin sees at most as many rows as there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.reshape import carry_forward
from ledgerline.plans.staging import type_payloads, typed_text


def complete_price_history(staged: DataFrame, archive: DataFrame) -> DataFrame:
    """One price per coin and day, from the coin's first day with a known price to its last.

    A day's price is the staged one, else the archive's close if that reads as a number,
    else the price of the nearest earlier day that has one. ``price_source`` tells which:
    ``staged``, ``archive`` or ``carried``. Rows without coin or day are left out.
    """
    prices = staged.select("coin_id", F.col("ingestion_date").alias("quote_date"), F.lit(0).alias("choice"),
                           F.col("current_price_usd").alias("price_usd"))
    closes = archive.select("coin_id", "quote_date", F.lit(1), typed_text(F.col("close_price"), "double"))
    known = (prices.union(closes).where("coin_id IS NOT NULL AND quote_date IS NOT NULL AND price_usd IS NOT NULL")
             .groupBy("coin_id", "quote_date").agg(F.min(F.struct("choice", "price_usd")).alias("best")))
    series = carry_forward(known, ["coin_id"], "quote_date", carried="carried")
    source = F.when(F.col("carried"), "carried").when(F.col("best.choice") == 0, "staged").otherwise("archive")
    return series.select("coin_id", "quote_date", "best.price_usd", source.alias("price_source"))


def daily_price_candles(raw: DataFrame) -> DataFrame:
    """Open, high, low and close of each coin's raw quotes per day, and how many loads quoted it.

    Of several prices at the first or last load time, the one updated last counts, then
    the highest. Repeated rows change nothing.
    """
    quotes = (type_payloads(raw).where("coin_id IS NOT NULL AND current_price_usd IS NOT NULL")
              .select("coin_id", "ingestion_date", "ingestion_timestamp", "coin_last_updated_at", "current_price_usd"))
    latest = F.struct("coin_last_updated_at", "current_price_usd")
    per_load = quotes.groupBy("coin_id", "ingestion_date", "ingestion_timestamp").agg(
        F.max(latest).alias("latest"), F.max("current_price_usd").alias("high"), F.min("current_price_usd").alias("low"))
    return per_load.groupBy("coin_id", "ingestion_date").agg(
        F.min_by("latest", "ingestion_timestamp")["current_price_usd"].alias("open_usd"),
        F.max("high").alias("high_usd"), F.min("low").alias("low_usd"),
        F.max_by("latest", "ingestion_timestamp")["current_price_usd"].alias("close_usd"),
        F.count(F.lit(1)).alias("quotes"))


def coin_risk_profile(staged: DataFrame) -> DataFrame:
    """Per coin: days with a price above 0, total return, volatility and deepest fall from a peak.

    Returns are fractions of the previous price, however many days lie between.
    Volatility is their sample deviation, NULL with fewer than two of them.
    """
    by_day = Window.partitionBy("coin_id").orderBy("ingestion_date")
    price = F.col("current_price_usd")
    rows = (staged.where("coin_id IS NOT NULL AND current_price_usd > 0")
            .select("coin_id", "ingestion_date", price, (price / F.lag(price).over(by_day) - 1).alias("return"),
                    (1 - price / F.max(price).over(by_day)).alias("drawdown")))
    return rows.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"),
        (F.max_by(price, "ingestion_date") / F.min_by(price, "ingestion_date") - 1).alias("total_return"),
        F.stddev_samp("return").alias("volatility"), F.max("drawdown").alias("max_drawdown"))


def market_index_daily(staged: DataFrame, start_level: float = 100.0) -> DataFrame:
    """A daily index of all coins with a price and market cap above 0, weighted by market cap.

    A day's return covers coins that also have an earlier row, and weighs each by its
    market cap there, so coins that enter or leave don't move the level.
    """
    by_day = Window.partitionBy("coin_id").orderBy("ingestion_date")
    price, cap = F.col("current_price_usd"), F.col("market_cap_usd")
    rows = (staged.where("coin_id IS NOT NULL AND current_price_usd > 0 AND market_cap_usd > 0")
            .select(F.col("ingestion_date").alias("report_date"), (price / F.lag(price).over(by_day) - 1).alias("return"),
                    F.lag(cap).over(by_day).alias("weight")))
    mean = F.sum(F.col("return") * F.col("weight")) / F.sum("weight")
    days = rows.groupBy("report_date").agg(F.count("return").alias("members"), mean.alias("day_return"))
    so_far = Window.orderBy("report_date")  # one row per day
    level = start_level * F.exp(F.coalesce(F.sum(F.log1p("day_return")).over(so_far), F.lit(0.0)))
    return days.select("report_date", "members", "day_return", level.alias("index_level"))
