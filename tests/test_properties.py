"""Properties of the staging jobs over generated raw tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.plans.marts import market_dominance
from ledgerline.plans.staging import read_staging, run_incremental, stage_snapshots
from ledgerline.streaming.staging import merge_into_staging
from tests.compare import diff

BASE = dt.datetime(2026, 1, 1)

raw_rows = st.lists(
    st.tuples(st.integers(0, 71),                      # load hour offset
              st.sampled_from(["a", "b", "c", None]),  # coin (None: JSON null id)
              st.integers(0, 5),                       # market cap / 1000
              st.one_of(st.none(), st.integers(0, 3))),  # minutes of last update
    min_size=1, max_size=25)


def to_raw(spark, rows):
    out = []
    for hour, coin, cap, minute in rows:
        body = {"id": coin, "symbol": "s", "name": "n", "market_cap": cap * 1000, "current_price": 1.0}
        if minute is not None:
            body["last_updated"] = f"2026-01-01T00:0{minute}:00Z"
        out.append((BASE + dt.timedelta(hours=hour), "feed", json.dumps(body)))
    return spark.createDataFrame(out, "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows, cuts=st.lists(st.integers(0, 72), max_size=3))
def test_time_ordered_incremental_runs_equal_rebuild(spark, rows, cuts):
    raw = to_raw(spark, rows)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "staging")
    for cut in sorted(cuts):
        # Whole loads arrive together: the cut falls between load times.
        run_incremental(spark, raw.where(F.col("ingestion_timestamp") < F.lit(BASE + dt.timedelta(hours=cut))), target)
    run_incremental(spark, raw, target)
    run_incremental(spark, raw, target)
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()],
                    [tuple(r) for r in stage_snapshots(raw).collect()])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows, split=st.integers(0, 25))
def test_stream_merges_in_any_order_equal_rebuild(spark, rows, split):
    raw = to_raw(spark, rows).withColumn("file_name", F.lit(None).cast("string")) \
        .withColumn("line_number", F.lit(None).cast("bigint"))
    ordered = raw.withColumn("__i", F.monotonically_increasing_id())
    later = ordered.where(F.col("__i") >= split).drop("__i")
    earlier = ordered.where(F.col("__i") < split).drop("__i")
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "staging")
    merge_into_staging(spark, later, target)
    merge_into_staging(spark, earlier, target)
    merge_into_staging(spark, later, target)
    assert not diff([tuple(r) for r in read_staging(spark, target).collect()],
                    [tuple(r) for r in stage_snapshots(raw).collect()])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=raw_rows)
def test_dominance_sums_to_about_100_per_day(spark, rows):
    dom = market_dominance(stage_snapshots(to_raw(spark, rows)))
    sums = dom.groupBy("report_date").agg(F.sum("market_dominance_pct").alias("s"),
                                          F.sum("market_cap_usd").alias("caps")).collect()
    for r in sums:
        if r.caps:
            assert abs(r.s - 100) < 0.001 * 4
