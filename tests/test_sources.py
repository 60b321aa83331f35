"""Landing sources, CSV seeds, catalog scans and the NDJSON file stream.

All payloads, responses and file names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerline.sources.files import like_to_regex, read_csv_with_schema, tables_by_pattern, tables_by_prefix, union_tables
from ledgerline.sources.landing import (
    append_raw,
    land_api_responses,
    landing_text,
    load_landing_folder,
    read_landing_files,
    read_raw,
    response_parse_report,
    split_api_responses,
)
from ledgerline.sources import new_files
from ledgerline.sources.new_files import load_new_files
from ledgerline.streaming.ingest import start_ndjson_ingest


def test_split_api_responses(spark):
    body = json.dumps([{"id": "a", "p": 1.5}, {"id": "a", "p": 1.5}, {"symbol": "no id"}, {"id": "é😀", "t": [1, {"k": None}]}])
    rows = [
        (1, dt.datetime(2026, 1, 1, 6, 0, 0, 123456), "https://x.test/m?page=1", 200, body),
        (2, dt.datetime(2026, 1, 1, 6), "https://x.test/m?page=2", 200, "[]"),
        (3, dt.datetime(2026, 1, 1, 6), "https://x.test/m?page=3", 429, '{"status": {"error_code": 429}}'),
        (4, dt.datetime(2026, 1, 1, 6), "https://x.test/m?page=4", 200, '[{"id": "b"}, {"id": "c"'),
        (5, dt.datetime(2026, 1, 1, 6), "https://x.test/m?page=5", 200, '{"error": "bad"}'),
        (6, dt.datetime(2026, 1, 1, 6), "https://x.test/m?page=6", 200, '[{"id": "d"}] tail'),
    ]
    responses = spark.createDataFrame(rows, "response_id long, requested_at timestamp_ntz, request_url string, "
                                            "http_status int, body string")
    out = split_api_responses(responses).collect()
    assert [(r.response_id, r.position) for r in sorted(out, key=lambda r: r.position)] == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert {r.ingestion_timestamp for r in out} == {dt.datetime(2026, 1, 1, 6, 0, 0, 123456)}
    assert {r.source_api for r in out} == {"quotehub"}
    parsed = [json.loads(r.raw_payload) for r in sorted(out, key=lambda r: r.position)]
    assert parsed == json.loads(body)
    report = response_parse_report(responses).first()
    assert (report.responses, report.successful, report.rejected, report.empty) == (6, 5, 3, 1)


def test_csv_with_declared_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive.csv")
    with open(path, "w") as fh:
        fh.write("coin_id,quote_date,close_price,market_cap,volume_24h,rank,exported_at\n")
        fh.write('a,2026-01-02,1.5,10,2.5,3,2026-01-03 01:02:03.456789\n')
        fh.write('b,2026-01-02,,,,,2026-01-03 01:02:03\n')
        fh.write('"c,d",2026-01-02,N/A,1,1.0,1,2026-01-03 00:00:00.000001\n')
    df = read_csv_with_schema(spark, path, "coin_id STRING, quote_date DATE, close_price STRING, market_cap BIGINT, "
                                           "volume_24h DOUBLE, rank INT, exported_at TIMESTAMP_NTZ")
    rows = {r.coin_id: tuple(r) for r in df.collect()}
    assert rows["a"] == ("a", dt.date(2026, 1, 2), "1.5", 10, 2.5, 3, dt.datetime(2026, 1, 3, 1, 2, 3, 456789))
    assert rows["b"][2:6] == (None, None, None, None)
    assert rows["c,d"][2] == "N/A"
    assert dict(df.dtypes)["exported_at"] == "timestamp_ntz"


def test_like_patterns():
    assert like_to_regex("snap_2026%").match("SNAP_2026_01")
    assert like_to_regex("snap_2026%").match("snapX2026")
    assert not like_to_regex("%_03").match("snap")
    assert like_to_regex("a.b%").match("a.bc") and not like_to_regex("a.b%").match("axbc")


def test_catalog_tables_by_pattern_and_prefix(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_a")
    spark.sql("CREATE DATABASE IF NOT EXISTS lake_b")
    for db, name, cols in [("lake_a", "events_01", "1 AS id, 'x' AS tag"), ("lake_a", "events_02", "2 AS id, 3.5 AS v"),
                           ("lake_a", "eventsx03", "3 AS id"), ("lake_b", "events_01", "'4' AS id")]:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        spark.sql(f"SELECT {cols}").write.option("path", os.path.join(scratch_dir, db, name)).saveAsTable(f"{db}.{name}")
    chosen = tables_by_pattern(spark, "lake_%", "EVENTS_0%", exclude="%_02")
    # `_` is a one-character wildcard, so eventsx03 matches too.
    assert chosen == [("lake_a", "events_01"), ("lake_a", "eventsx03"), ("lake_b", "events_01")]
    assert tables_by_prefix(spark, "lake_a", "events_") == [("lake_a", "events_01"), ("lake_a", "events_02"),
                                                            ("lake_a", "eventsx03")]
    union = union_tables(spark, tables_by_prefix(spark, "lake_a", "events_"))
    assert union.columns == ["_source_relation", "id", "tag", "v"]
    assert sorted(tuple(r) for r in union.select("_source_relation", "id").collect()) == [
        ("lake_a.events_01", 1), ("lake_a.events_02", 2), ("lake_a.eventsx03", 3)]


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


FILES = {
    "d1/f1.json.gz": ['{"id": "a"}', "", '{"id": "b"'],
    "d1/f2.json.gz": ["\ufeff" + '{"id": "c"}', "null", '{"id": "d"} x'],
    "d2/f3.json.gz": ['{"id": "e", "id": "e"}', '  {"id": "f"}  '],
    "d2/f4.json.gz": ['{"id": "g"}'],
}


def test_batch_folder_load(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for name, lines in FILES.items():
        _write(landing, name, lines)
    rows = load_landing_folder(spark, landing, None, dt.datetime(2026, 4, 1), glob="*/*").collect()
    assert sorted((r.file_name, r.line_number, r.raw_payload) for r in rows) == [
        ("d1/f1.json.gz", 1, '{"id": "a"}'), ("d1/f2.json.gz", 1, '{"id": "c"}'),
        ("d2/f3.json.gz", 2, '{"id": "f"}'), ("d2/f4.json.gz", 1, '{"id": "g"}')]
    recursive = load_landing_folder(spark, landing, None, dt.datetime(2026, 4, 1)).count()
    assert recursive == 4


def test_file_stream_loads_each_file_once_across_restarts(spark, scratch_dir):
    landing, raw, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "raw", "checkpoint"))
    names = list(FILES)
    for batch in (names[:2], names[2:] + names[:1]):  # the second batch offers f1 again
        for name in batch:
            _write(landing, name, FILES[name])
        q = start_ndjson_ingest(spark, landing, raw, ckpt, glob="*/*", max_files_per_trigger=1)
        q.awaitTermination()
        q.stop()
    rows = read_raw(spark, raw).collect()
    keys = sorted((r.file_name, r.line_number) for r in rows)
    assert keys == [("d1/f1.json.gz", 1), ("d1/f2.json.gz", 1), ("d2/f3.json.gz", 2), ("d2/f4.json.gz", 1)]
    batch = load_landing_folder(spark, landing, None, dt.datetime(2026, 4, 1), glob="*/*")
    assert sorted(r.raw_payload for r in rows) == sorted(r.raw_payload for r in batch.collect())
    assert read_raw(spark, raw).where(F.col("ingestion_timestamp").isNull()).count() == 0


def test_stream_and_batch_loads_share_the_raw_table(spark, scratch_dir):
    landing, raw, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "raw", "checkpoint"))
    earlier = spark.createDataFrame([(dt.datetime(2026, 1, 1), "quotehub", '{"id": "old"}')],
                                    "ingestion_timestamp timestamp_ntz, source_api string, raw_payload string")
    append_raw(earlier, raw)
    for name, lines in FILES.items():
        _write(landing, name, lines)
    ten_days_ago = time.time() - 10 * 86400
    os.utime(os.path.join(landing, next(iter(FILES))), (ten_days_ago, ten_days_ago))
    q = start_ndjson_ingest(spark, landing, raw, ckpt, glob="*/*", max_files_per_trigger=1)
    q.awaitTermination()
    append_raw(earlier, raw)
    ids = sorted(r.raw_payload for r in read_raw(spark, raw).collect())
    assert ids == ['{"id": "a"}', '{"id": "c"}', '{"id": "f"}', '{"id": "g"}', '{"id": "old"}', '{"id": "old"}']


def _stored(spark, raw):
    return sorted((r.file_name, r.line_number, r.ingestion_timestamp.day) for r in read_raw(spark, raw).collect())


def test_each_load_takes_only_new_files(spark, scratch_dir):
    landing, raw = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "raw")
    for name in ("d1/f1.json.gz", "d1/f2.json.gz"):
        _write(landing, name, FILES[name])
    _write(landing, "d 1/a+b%20é.json.gz", ['{"id": "odd name"}'])
    assert load_new_files(spark, landing, raw, dt.datetime(2026, 4, 1)) == 3
    for name, lines in FILES.items():
        _write(landing, name, lines)
    assert load_new_files(spark, landing, raw, dt.datetime(2026, 4, 2)) == 2
    assert load_new_files(spark, landing, raw, dt.datetime(2026, 4, 3)) == 0
    assert _stored(spark, raw) == [("d 1/a+b%20é.json.gz", 1, 1), ("d1/f1.json.gz", 1, 1), ("d1/f2.json.gz", 1, 1),
                                   ("d2/f3.json.gz", 2, 2), ("d2/f4.json.gz", 1, 2)]


def test_files_of_a_load_are_compared_in_many_tasks(spark, scratch_dir, monkeypatch):
    landing, raw, seen = (os.path.join(scratch_dir, p) for p in ("landing", "raw", "seen"))
    os.mkdir(seen)

    @F.udf("boolean")
    def noted(path):
        with open(f"{seen}/{TaskContext.get().taskAttemptId()}", "a") as out:
            out.write(path + "\n")
        return True

    def listed(spark, folder, glob=None, fmt="text"):
        files = landing_text(spark, folder, glob, fmt)
        return files.where(noted("_metadata.file_path")) if fmt == "binaryFile" else files

    monkeypatch.setattr(new_files, "landing_text", listed)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        _write(landing, "d0/first.json.gz", ['{"id": "first"}'])
        assert load_new_files(spark, landing, raw, dt.datetime(2026, 4, 1)) == 1
        for k in range(6):
            _write(landing, f"d1/f{k}.json.gz", [f'{{"id": {k}}}'])
        assert load_new_files(spark, landing, raw, dt.datetime(2026, 4, 2)) == 6
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    files_per_task = []
    for task in os.listdir(seen):
        with open(os.path.join(seen, task)) as lines:
            files_per_task.append(len(lines.readlines()))
    assert sum(files_per_task) >= 8 and max(files_per_task) == 1


def test_stopped_load_is_finished_by_the_next(spark, scratch_dir, monkeypatch):
    landing, raw = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "raw")
    _write(landing, "d1/f1.json.gz", FILES["d1/f1.json.gz"])

    def stopped(rows, path, mode):
        append_raw(rows, path, mode)
        os.remove(os.path.join(path, "_SUCCESS"))
        raise RuntimeError("stopped before the load was complete")

    monkeypatch.setattr(new_files, "append_raw", stopped)
    with pytest.raises(RuntimeError):
        load_new_files(spark, landing, raw, dt.datetime(2026, 4, 1))
    monkeypatch.undo()
    _write(landing, "d2/f4.json.gz", FILES["d2/f4.json.gz"])
    assert load_new_files(spark, landing, raw, dt.datetime(2026, 4, 2)) == 2
    assert _stored(spark, raw) == [("d1/f1.json.gz", 1, 1), ("d2/f4.json.gz", 1, 2)]


def test_lines_of_a_file_read_in_many_blocks_are_numbered(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "landing"))
    with open(os.path.join(scratch_dir, "landing", "large.json"), "w", newline="") as out:
        out.writelines(f'{{"id": {k}}}' + (k % 7) * " " + ("\r\n" if k % 3 else "\n") for k in range(1, 20_001))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_landing_files(spark, os.path.join(scratch_dir, "landing"))
        assert lines.select("file_name").distinct().count() == 1
        assert landing_text(spark, os.path.join(scratch_dir, "landing")).rdd.getNumPartitions() > 5
        assert lines.where(F.get_json_object("line", "$.id").cast("long") == F.col("line_number")).count() == 20_000
        assert lines.where("line like '%\r'").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_renewed_stream_keeps_earlier_rows(spark, scratch_dir):
    landing, raw, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "raw", "checkpoint"))
    for number, name in enumerate(["d1/f1.json.gz", "d2/f4.json.gz"]):
        _write(landing, name, FILES[name])
        start_ndjson_ingest(spark, landing, raw, ckpt, glob=f"d{number + 1}/*").awaitTermination()
        os.rename(ckpt, f"{ckpt}-{number}")
    assert [key[:2] for key in _stored(spark, raw)] == [("d1/f1.json.gz", 1), ("d2/f4.json.gz", 1)]


def test_landing_responses_keeps_the_parse_report(spark, scratch_dir):
    rows = [(1, None, None, 200, '[{"id": "a"}, {"id": "b"}]'), (2, None, None, 200, "[{"), (3, None, None, 429, "{}")]
    responses = spark.createDataFrame(rows, "response_id long, requested_at timestamp_ntz, request_url string, "
                                            "http_status int, body string")
    land_api_responses(responses, f"{scratch_dir}/raw", f"{scratch_dir}/report")
    assert read_raw(spark, f"{scratch_dir}/raw").count() == 2
    assert tuple(spark.read.parquet(f"{scratch_dir}/report").first()) == (3, 2, 1, 0)
