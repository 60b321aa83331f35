"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (
    blank_to_null,
    haversine_distance,
    parse_json_array,
    parse_json_object,
    safe_add,
    safe_divide,
    safe_subtract,
    slugify,
    surrogate_key,
    trim_spaces,
    url_host,
    url_parameter,
    url_path,
    width_bucket,
)
from ledgerline.functions.columns import SURROGATE_NULL_TOKEN


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_surrogate_key_golden_and_nulls(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c"), (None, None, None)], "x string, y string, z string")
    rows = df.select(surrogate_key(["x", "y", "z"]).alias("k"),
                     surrogate_key(["x", "y", "z"], nulls_as_empty=True).alias("e")).collect()
    assert rows[0]["k"] == "7b193b3d33184464106f41ddf733783b"
    assert rows[1]["k"] == md5(f"a-{SURROGATE_NULL_TOKEN}-c")
    assert rows[1]["e"] == md5("a--c")
    assert rows[2]["e"] == md5("--")
    assert rows[1]["k"] != rows[1]["e"]


def test_surrogate_key_renders_dates_and_integers(spark):
    df = spark.sql("SELECT 'coin' AS c, 42L AS v, DATE'2026-01-05' AS d, CAST(NULL AS DATE) AS u")
    key = df.select(surrogate_key(["c", "v", "d", "u"], nulls_as_empty=True)).first()[0]
    assert key == md5("coin-42-2026-01-05-")


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (4, None, 3), (None, None, 2), (6, 3, 0)],
                               "a int, b int, c int")
    rows = df.select(safe_add(["a", "b", "c"]).alias("add"), safe_subtract(["a", "b", "c"]).alias("sub"),
                     safe_divide("a", "c").alias("div")).collect()
    assert [r["add"] for r in rows] == [4, 0, 7, 2, 9]
    assert [r["sub"] for r in rows] == [-2, 0, 1, -2, 3]
    assert rows[0]["div"] == pytest.approx(1 / 3)
    assert rows[1]["div"] is None
    assert rows[4]["div"] is None  # division by zero gives NULL


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(-25.0,), (-20.0,), (-15.0,), (-0.1,), (19.99,), (20.0,), (35.0,), (None,)], "v double")
    got = [r[0] for r in df.select(width_bucket("v", -20, 20, 8)).collect()]
    assert got == [0, 1, 2, 4, 8, 9, 9, None]


def test_haversine_example_and_laws(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431),
                                (52.379189, 4.899431, 48.864716, 2.349014),
                                (10.0, 0.0, 10.0, 0.0),
                                (None, 1.0, 2.0, 3.0),
                                (90.0, 0.0, -90.0, 180.0)],
                               "a double, b double, c double, d double")
    rows = df.select(haversine_distance("a", "b", "c", "d").alias("mi"),
                     haversine_distance("a", "b", "c", "d", unit="km").alias("km")).collect()
    assert rows[0]["mi"] == pytest.approx(267, abs=1)
    assert rows[0]["km"] == pytest.approx(430, abs=1)
    assert rows[0]["mi"] == pytest.approx(rows[1]["mi"])
    assert rows[2]["mi"] == 0.0
    assert rows[3]["mi"] is None
    assert rows[4]["mi"] == pytest.approx(3961 * 3.141592653589793, rel=1e-9)
    with pytest.raises(ValueError):
        haversine_distance("a", "b", "c", "d", unit="nm")


URLS = [
    "https://api.quotehub.test/api/v3/coins/markets?per_page=50&page=2",
    "http://WWW.Example.test:8080/a/b?x=1#frag",
    "android-app://com.example.app/path",
    "example.test",
    "example.test?q=1",
    "example.test/#top",
    "",
    None,
    "https://h.test/p?user_id=7&id=3",
]


def test_url_parts(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "u string")
    rows = df.select(url_host("u").alias("host"), url_path("u").alias("path"),
                     url_parameter("u", "page").alias("page"), url_parameter("u", "per_page").alias("pp"),
                     url_parameter("u", "id").alias("id")).collect()
    assert [r["host"] for r in rows] == ["api.quotehub.test", "WWW.Example.test:8080", "com.example.app",
                                         "example.test", "example.test", "example.test", "", None, "h.test"]
    assert [r["path"] for r in rows] == ["api/v3/coins/markets", "a/b", "/com.example.app/path",
                                         "example.test", "", "#top", "", None, "p"]
    assert rows[0]["page"] == "50"  # substring match: per_page= contains page=
    assert rows[0]["pp"] == "50"
    assert rows[8]["id"] == "7"  # user_id= is matched first
    assert rows[3]["page"] is None


def test_slugify_rules(spark):
    texts = ["  Meme Coins", "L2 / Rollup", "layer-1 ", "Café Payments", "3D Worlds", "", None, "A--B  C"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(slugify("t")).collect()]
    assert got == ["_meme_coins", "l2__rollup", "layer_1_", "caf_payments", "_3d_worlds", "", "", "a_b_c"]


def test_blank_to_null_and_space_trim(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (None,), ("x",)], "t string")
    rows = df.select(blank_to_null("t").alias("n"), trim_spaces("t").alias("s")).collect()
    assert [r["n"] for r in rows] == [None, "  ", "\t", None, "x"]
    assert [r["s"] for r in rows] == ["", "", "\t", None, "x"]


def test_strict_json_object_acceptance(spark):
    # Made-up landing lines covering each way a line can be malformed.
    lines = [
        '{"id": "a", "n": {"k": [1, 2]}}',
        '\ufeff{"id": "b"}',
        '   {"id": "c"}  \t',
        "null",
        "",
        "   ",
        '{"id": "d", "name": "x"',
        '{"id": "e"} }',
        '{"id": "f"} trailing',
        '{"id": "g", "id": "h"}',
        '{"id": "i", "n": {"k": 1, "k": 2}}',
        '[{"id": "j"}]',
        '{"t": "brace } and \\" quote {"}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    ok = [r[0] for r in df.select(parse_json_object(F.col("line")).isNotNull()).collect()]
    assert ok == [True, True, True, False, False, False, False, False, False, False, False, False, True]


def test_strict_json_array_acceptance(spark):
    bodies = ['[{"id": "a"}, {"id": "b"}]', "[]", '{"error": "rate limited"}', '[{"id": "a"},', "[1] [2]", " [ ] "]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    ok = [r[0] for r in df.select(parse_json_array(F.col("b")).isNotNull()).collect()]
    assert ok == [True, True, False, False, False, True]
