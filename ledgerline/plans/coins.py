"""What all sources together know of a coin, and how they agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.asof import attach_latest
from ledgerline.operators.numbering import number_rows
from ledgerline.plans.staging import type_payloads, typed_text


def coin_registry(staged: DataFrame, profiles: DataFrame, listings: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per coin id that any source holds, numbered from 1 in code point order.

    ``sources`` names the sources that hold it; the first and last quoted day come from
    staging and the archive. Symbol and name are those of the coin's profile, the one
    updated last if it has several, else those of its newest staged row.
    """
    names = [F.col("symbol"), F.col("coin_name")]
    found = staged.select("coin_id", F.lit("feed").alias("source"), F.col("ingestion_date").alias("day"),
                          F.struct("ingestion_date", *names).alias("snapshot"))
    for other in (profiles.select("coin_id", F.lit("profiles").alias("source"), F.struct("updated_at", *names).alias("profile")),
                  listings.select("coin_id", F.lit("listings").alias("source")),
                  archive.select("coin_id", F.lit("archive").alias("source"), F.col("quote_date").alias("day"))):
        found = found.unionByName(other, allowMissingColumns=True)
    coins = found.where("coin_id IS NOT NULL").groupBy("coin_id").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.min("day").alias("first_quoted"),
        F.max("day").alias("last_quoted"), F.max("profile").alias("profile"), F.max("snapshot").alias("snapshot"))
    symbol, coin_name = (F.when(F.col("profile").isNotNull(), F.col("profile")[c]).otherwise(F.col("snapshot")[c]).alias(c)
                         for c in ("symbol", "coin_name"))
    return number_rows(coins, "coin_id").select(
        (F.col("position") + 1).alias("coin_number"), "coin_id", symbol, coin_name, "sources", "first_quoted", "last_quoted")


def archive_price_reconciliation(archive: DataFrame, raw: DataFrame) -> DataFrame:
    """Each archived close beside the raw quote that was newest when the close was exported.

    ``deviation`` is the quote's distance from the close as a fraction of the close, NULL
    if either is missing or the close is 0. Of several quotes of one load, the one updated
    last counts, then the highest. Of several exports of a coin-day, the newest counts.
    """
    closes = (archive.groupBy("coin_id", "quote_date").agg(F.max(F.struct("exported_at", "close_price")).alias("export"))
              .select("coin_id", "quote_date", F.col("export.exported_at").alias("at"),
                      typed_text(F.col("export.close_price"), "double").alias("close_usd")))
    quotes = (type_payloads(raw).where("coin_id IS NOT NULL AND current_price_usd IS NOT NULL")
              .groupBy("coin_id", F.col("ingestion_timestamp").alias("at"))
              .agg(F.max(F.struct("coin_last_updated_at", "current_price_usd"))["current_price_usd"].alias("price")))
    deviation = F.when(F.col("close_usd") != 0, F.col("quote.price") / F.col("close_usd") - 1)
    return attach_latest(closes, quotes, ["coin_id"], "at", "quote").select(
        "coin_id", "quote_date", "close_usd", F.col("quote.at").alias("quoted_at"),
        F.col("quote.price").alias("quote_usd"), deviation.alias("deviation"))


def venue_listing_history(listings: DataFrame) -> DataFrame:
    """Per coin and day, the venues on which its listings open and those on which they close.

    Each listing counts by its own two dates, so a venue where one period ends as the next
    begins is in both lists. Days on which nothing opens or closes have no row.
    """
    opened = F.struct(F.col("listed_from").alias("day"), F.col("venue_id").alias("opened"), F.lit(None).cast("long").alias("closed"))
    closed = F.struct(F.col("listed_until").alias("day"), F.lit(None).cast("long").alias("opened"), F.col("venue_id").alias("closed"))
    return (listings.select("coin_id", F.inline(F.array(opened, closed))).where("day IS NOT NULL")
            .groupBy("coin_id", "day").agg(F.array_sort(F.collect_set("opened")).alias("opened_venues"),
                                           F.array_sort(F.collect_set("closed")).alias("closed_venues")))


def landing_delivery_gaps(lines: DataFrame, folder: str = "stage/quotehub/") -> DataFrame:
    """Runs of days without a landing file, with the files delivered just before and after.

    Files are dated by the ``YYYY/MM/DD/`` that follows ``folder`` in their name; other
    names play no part. Names sort by that date, so the first and last name of each day
    are all that is needed.
    """
    dated = F.regexp_extract("file_name", rf"^\Q{folder}\E([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/", 1)
    days = (lines.select("file_name", F.translate(dated, "/", "-").try_cast("date").alias("day")).where("day IS NOT NULL")
            .groupBy("day").agg(F.min("file_name").alias("next_file"), F.max("file_name").alias("last_file")))
    by_day = Window.orderBy("day")  # one row per day
    return (days.select(F.lag("last_file").over(by_day).alias("previous_file"), "next_file",
                        F.date_add(F.lag("day").over(by_day), 1).alias("first_missing"),
                        F.date_sub("day", 1).alias("last_missing"))
            .withColumn("missing_days", (F.datediff("last_missing", "first_missing") + 1).cast("long"))
            .where("missing_days > 0"))
