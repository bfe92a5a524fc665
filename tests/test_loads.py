"""Raw JSON loads against a plain-Python statement of the rules, plus the
hand-checkable fixture, strict mode and incremental restarts."""

from __future__ import annotations

import datetime
import decimal
import os
import re
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from tests.json_rules import EVENT_COLUMNS, SONG_COLUMNS, classify
from tunestar import jobs
from tunestar.plans import logfiles
from tunestar.sources import json_load as J
from tunestar.warehouse.incremental import IncrementalLogLoader


def _raw(scale, table, cols):
    path = os.path.join(data_dir(scale), f"{table}.parquet")
    return duckdb.sql(f"SELECT {', '.join(cols)} FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_load_matches_rules(spark, scale):
    rows = _raw(scale, "log_lines", ["path", "line_no", "line"])
    expected_ok, expected_bad = [], []
    for path, line_no, line in rows:
        status, values = classify(line, EVENT_COLUMNS)
        if status == "accepted":
            expected_ok.append(values)
        elif status == "rejected":
            expected_bad.append((path, line_no, line))
    lines = jobs.T.log_lines(spark, data_dir(scale))
    assert_same_bag(spark_rows(J.load_staging_events(lines)), expected_ok, "staging_events")
    assert_same_bag(spark_rows(J.event_load_errors(lines), ["path", "line_no", "line"]), expected_bad, "rejects")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_song_load_matches_rules(spark, scale):
    rows = _raw(scale, "song_files", ["path", "body"])
    expected_ok = [v for _, b in rows for s, v in [classify(b, SONG_COLUMNS)] if s == "accepted"]
    expected_bad = [(p, b) for p, b in rows if classify(b, SONG_COLUMNS)[0] == "rejected"]
    files = jobs.T.song_files(spark, data_dir(scale))
    assert_same_bag(spark_rows(J.load_staging_songs(files)), expected_ok, "staging_songs")
    assert_same_bag(spark_rows(J.song_load_errors(files), ["path", "body"]), expected_bad, "rejects")


# Made-up records for the test: the hand-checkable catalogue and log.
SONG_BODIES = [
    '{"song_id":"S1","title":"Alpha","artist_id":"A1","artist_name":"Ann","artist_location":"","duration":152.92,"year":0}',
    '{"song_id":"S1","title":"Alpha","artist_id":"A1","artist_name":"Ann","artist_location":"  ","duration":152.1,"year":0}',
    '{"song_id":"S2","title":"Beta","artist_id":"A1","artist_name":"Ann / Bo","duration":200.1,"year":2001}',
    '{"song_id":"S3","title":"Alpha","artist_id":"A2","artist_name":"Zoé","artist_latitude":41.1496109,"artist_longitude":-8.6109939,"year":1999}',
    '{"song_id":null,"title":"Orphan","artist_id":null,"artist_name":"Nobody","year":0}',
]
LOG_LINES = [
    '{"userId":"1","firstName":"A","lastName":"X","gender":"F","level":"free","page":"NextSong","song":"Alpha","artist":"Ann","sessionId":1,"ts":1546128000000}',
    '{"userId":"1","firstName":"A","lastName":"X","gender":"F","level":"free","page":"NextSong","song":"Alpha","artist":"Ann","sessionId":1,"ts":1546128000000}',
    '{"userId":"1","firstName":"A","lastName":"X","gender":"F","level":"paid","page":"NextSong","song":"Alpha","artist":"Ann","sessionId":1,"ts":1546128000001}',
    '{"userId":"2","firstName":"B","lastName":"Y","gender":"Male","level":"free","page":"NextSong","song":"Beta","artist":"Ann \\/ Bo","sessionId":2,"ts":1546128000001}',
    '{"userId":"2","firstName":"B","lastName":"Y","gender":"M","level":"paid","page":"NextSong","song":"Alpha","artist":"Zoé","sessionId":3,"ts":1546214400000}',
    '{"userId":"3","firstName":"C","lastName":"Z","gender":"F","level":"free","page":"NextSong","song":"alpha","artist":"Ann","sessionId":4,"ts":1546300800000}',
    '{"userId":"","level":"free","page":"NextSong","song":"Alpha","artist":"Ann","sessionId":5,"ts":1546300800005}',
    '{"userId":"4","firstName":"D","lastName":"W","gender":"M","level":"paid","page":"Home","sessionId":6,"ts":1546300800009}',
]


def _lines(spark, texts, day="2018-12-30"):
    rows = [(f"log_data/2018/12/{day}-events-000.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def _files(spark, bodies):
    rows = [(f"song_data/A/B/C/TR{i}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, body string")


def test_odd_values_are_rejected_or_cut(spark):
    # Made-up log lines for the test, one per rule.
    long_text = "a" * 255 + "é"
    texts = [
        "   ",
        '{"userId":"abc","page":"Home","ts":1}',
        '{"userId":"3000000000","page":"Home","ts":1}',
        '{"userId":"7.5","page":"Home","ts":1}',
        '{"userId":"8","page":"Home","ts":1}{"userId":"9"}',
        '{"userId":"8","userId":"9","ts":1}',
        '{"userId":"8","page":"Home","ts":1',
        '[{"userId":"8"}]',
        f'{{"userId":"12","status":"404","artist":"{long_text}","gender":"Female","location":" \\t","tz":"x","ts":1}}',
    ]
    c = J.classify_log_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert [r._status for r in c] == ["blank"] + ["rejected"] * 7 + ["accepted"]
    ok = c[-1]
    assert ok.userId == 12 and ok.status == 404 and ok.gender == "F" and ok.location is None
    assert ok.artist == "a" * 255
    assert ok.ts == datetime.datetime(1970, 1, 1, 0, 0, 0, 1000)


def test_incremental_load_exactly_once(spark, scratch_dir):
    lines = jobs.T.log_lines(spark, data_dir("sf0.001"))
    state = os.path.join(scratch_dir, f"inc-{uuid.uuid4().hex[:8]}")
    loader = IncrementalLogLoader(spark, state)
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    loader.run(lines.where(F.col("path").isin(paths[: len(paths) // 3])))
    # A run that stopped after writing staging but before its ledger commit.
    orphan = J.load_staging_events(lines).withColumn("load_run", F.lit("stopped-run"))
    orphan.write.mode("append").partitionBy("load_run").parquet(f"{state}/staging")
    loader.run(lines.where(F.col("path").isin(paths[: 2 * len(paths) // 3])))
    loader.run(lines)
    loader.run(lines)
    assert_same_bag(spark_rows(loader.staging_events()), spark_rows(J.load_staging_events(lines)), "staging")
    ledger = loader.loaded_files().collect()
    assert sorted(r.path for r in ledger) == paths
    expected = {
        r.path: (r.n_accepted, r.n_rejected) for r in logfiles.log_file_inventory(lines).collect()
    }
    assert {r.path: (r.rows_loaded, r.rows_rejected) for r in ledger} == expected


def test_duplicate_log_lines_match_sql(spark):
    df = jobs.duplicate_log_lines(spark, data_dir("sf0.01"))
    assert_same_bag(spark_rows(df), duck_rows(duck("sf0.01"), logfiles.DUPLICATE_LOG_LINES_SQL), "dups")


def test_inventory_and_late_lines_agree(spark):
    inv = jobs.log_file_inventory(spark, data_dir("sf0.01"))
    bad = inv.where("n_blank + n_rejected + n_accepted <> n_lines").count()
    assert bad == 0
    late = jobs.late_log_lines(spark, data_dir("sf0.01"))
    assert late.where("days_late > 0").count() == inv.agg(F.sum("n_late")).first()[0]


def test_the_jvm_compiles_the_code_of_a_load(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/log_lines.parquet")
    J.classify_log_lines(lines).createOrReplaceTempView("classified_lines")
    plan = spark.sql("EXPLAIN CODEGEN SELECT * FROM classified_lines").first()[0]
    # The JVM only interprets methods of more than 8,000 bytes.
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) <= 8000
