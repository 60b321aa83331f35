"""Market analytics checked against brute-force versions on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.analytics import category_value_counts, coin_venue_coverage

D = dt.date


def brute_coverage(days, listings):
    out = {}
    for coin, d in days:
        open_rows = [lst for lst in listings if lst[1] == coin and lst[3] <= d and (lst[4] is None or d < lst[4])]
        out[(coin, d)] = (len(open_rows), len({lst[2] for lst in open_rows}))
    return out


def test_coverage_sweep_equals_pairing(spark):
    listings = [
        (1, "a", 10, D(2026, 1, 1), D(2026, 1, 5)),
        (2, "a", 10, D(2026, 1, 3), D(2026, 1, 8)),   # overlaps listing 1 on the same venue
        (3, "a", 10, D(2026, 1, 8), None),            # touches listing 2, open-ended
        (4, "a", 11, D(2026, 1, 4), D(2026, 1, 4)),   # empty period
        (5, "a", 11, D(2026, 1, 6), D(2026, 1, 2)),   # ends before it starts
        (6, "a", 12, D(2026, 1, 2), D(2026, 1, 3)),
        (7, "b", 10, D(2026, 1, 5), None),
        (8, "b", 10, D(2026, 1, 5), None),            # repeated period
    ]
    days = [(c, D(2026, 1, k)) for c in ("a", "b", "z") for k in range(1, 11)]
    staged = spark.createDataFrame([(c, d) for c, d in days], "coin_id string, ingestion_date date")
    lst = spark.createDataFrame(listings, "listing_id long, coin_id string, venue_id long, "
                                          "listed_from date, listed_until date")
    got = {(r.coin_id, r.ingestion_date): (r.open_listings, r.open_venues)
           for r in coin_venue_coverage(staged, lst).collect()}
    assert got == brute_coverage(days, listings)


def test_nearest_venue_grid_equals_brute_force(spark):
    import math
    import random

    from ledgerline.plans.analytics import nearest_venue

    rnd = random.Random(5)
    pts = [(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(1, 60)]
    pts += [(100, 48.85, 2.35), (101, 48.85, 2.35), (102, 48.8501, 2.3501),   # duplicates and a near point
            (103, 90.0, 0.0), (104, -90.0, 0.0), (105, 0.0, 179.9999), (106, 0.0, -179.9999),
            (107, None, 1.0)]

    def km(a, b):
        p1, p2 = a[1] * math.pi / 180, b[1] * math.pi / 180
        l1, l2 = a[2] * math.pi / 180, b[2] * math.pi / 180
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return 2 * 3961 * math.asin(math.sqrt(min(h, 1.0))) * 1.60934

    usable = [p for p in pts if p[1] is not None]
    want = {}
    for p in usable:
        d, other = min((km(p, q), q[0]) for q in usable if q[0] != p[0])
        want[p[0]] = (other, d)
    df = spark.createDataFrame(pts, "venue_id long, latitude double, longitude double")
    got = {r.venue_id: (r.nearest_venue_id, r.distance_km) for r in nearest_venue(df).collect()}
    assert set(got) == set(want)
    for k, (other, d) in want.items():
        assert got[k][0] == other
        assert abs(got[k][1] - d) < 1e-6


def test_jobs_need_a_place_to_store_results(spark, monkeypatch):
    def unset(session):
        raise RuntimeError("not set")

    monkeypatch.setattr(jobs, "checkpoint_root", unset)
    with pytest.raises(RuntimeError):
        jobs.output_path(spark, "x")
    assert jobs.output_path(spark, "x", "/shared/out") == "/shared/out/x"


def test_category_positions_without_one_task_for_all(spark):
    profiles = spark.createDataFrame([(x,) for x in ["b", "b", "a", None, "c", "c"]], "category string")
    counts = category_value_counts(profiles)
    assert sorted((x.position, x.category, x["rows"]) for x in counts.collect()) == [
        (1, "b", 2), (2, "c", 2), (3, None, 1), (4, "a", 1)]
    assert "row_number" not in counts._jdf.queryExecution().toString()
