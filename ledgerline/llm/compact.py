"""Stored tables that are read in as few parts as their rows need."""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_ROWS = 200_000


def compact(df: DataFrame) -> DataFrame:
    """Store ``df`` and read it in parts of about ``PART_ROWS`` rows, or in those it has if they hold more.

    A search in many steps over tables of ids would otherwise send a handful of rows
    through every partition of the session in each step, and leave thousands of nearly
    empty shuffle files. Steps over tables of a single part need no shuffle at all.
    """
    stored = df.checkpoint()
    return stored.coalesce(max(1, -(-stored.count() // PART_ROWS)))
