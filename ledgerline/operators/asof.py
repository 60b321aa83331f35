"""Attach to each row the newest earlier row of a history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, name: str) -> DataFrame:
    """Add ``name``: the history row of the same ``keys`` with the greatest ``at`` not after the row's own.

    It is a struct of the history's columns other than the keys, NULL if there is no such
    row or the row's ``at`` is NULL. The history should hold one row per keys and ``at``;
    of several, the greatest counts. All ``rows`` stay, repeated ones too.

    Rows are matched within each key's days, and a row without an earlier one on its day
    takes the last of the nearest day before. So no task sorts more than a single day of
    a key, or one entry per day, however long the key's history is.
    """
    values = F.struct(at, *[c for c in history.columns if c not in (*keys, at)])
    known = history.where(F.col(at).isNotNull()).select(*keys, at, values.alias("__known"))
    asked = rows.select(*keys, at, F.struct(*rows.columns).alias("__row"))
    events = (known.unionByName(asked, allowMissingColumns=True)
              .withColumn("__day", F.to_date(at)).checkpoint())

    same_day = (Window.partitionBy(*keys, "__day").orderBy(at, F.col("__row").isNotNull(), "__known")
                .rowsBetween(Window.unboundedPreceding, 0))
    days_before = (Window.partitionBy(*keys).orderBy("__day")
                   .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (events.groupBy(*keys, "__day").agg(F.max("__known").alias("__last"))
               .withColumn("__before", F.last("__last", ignorenulls=True).over(days_before))
               .where("__before IS NOT NULL").select(*keys, "__day", "__before"))
    return (events.withColumn("__found", F.last("__known", ignorenulls=True).over(same_day))
            .where("__row IS NOT NULL").join(earlier, [*keys, "__day"], "left")
            .select("__row.*", F.coalesce("__found", "__before").alias(name)))
