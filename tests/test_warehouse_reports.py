"""Ad-hoc SQL, the report runner and late lines over stored and raw data."""

from __future__ import annotations

import datetime
import json
import os
import re

import pytest

from tests.compare import  spark_rows
from tests.conftest import data_dir
from tunestar import jobs
from tunestar.operators import graph

SCALE = "sf0.001"


def test_adhoc_sql_answers_and_leaves_the_session_as_it_was(spark):
    before = spark.catalog.currentDatabase()
    result = jobs.adhoc_sql(spark, data_dir(SCALE), "SELECT level, count(*) AS n FROM dm_users WHERE level <> :no GROUP BY level", {"no": "x"})
    assert spark.catalog.currentDatabase() == before
    expected: dict[str, int] = {}
    for user in spark_rows(jobs.build_dm_users(spark, data_dir(SCALE)), ["level"]):
        expected[user[0]] = expected.get(user[0], 0) + 1
    assert dict(spark_rows(result)) == expected


def test_late_lines_by_file_name_and_time(spark):
    """Against the lines' own text: the date in the path and the `ts` number."""
    late = {(r.path, r.line_no): r.days_late for r in jobs.late_log_lines(spark, data_dir(SCALE)).collect()}
    lines = spark.read.parquet(os.path.join(data_dir(SCALE), "log_lines.parquet")).collect()
    rejected = {(r.path, r.line_no) for r in jobs.event_load_errors(spark, data_dir(SCALE)).collect()}
    expected = {}
    for r in lines:
        if r.line.strip() and (r.path, r.line_no) not in rejected and (ts := json.loads(r.line).get("ts")) is not None:
            day = int(ts) // 86_400_000
            year, month, date = map(int, re.search(r"(\d+)-(\d+)-(\d+)-events", r.path).groups())
            filed = (datetime.date(year, month, date) - datetime.date(1970, 1, 1)).days
            if filed != day:
                expected[r.path, r.line_no] = filed - day
    assert late == expected and late


def test_everyone_with_ten_unplayed_songs_gets_ten(spark):
    result = jobs.song_recommendations(spark, data_dir(SCALE)).groupBy("user_id").count().collect()
    fact = jobs.build_ft_songplays(spark, data_dir(SCALE))
    songs = fact.select("song_id").distinct().count()
    played = {r.user_id: r["count"] for r in fact.select("user_id", "song_id").distinct().groupBy("user_id").count().collect()}
    assert {r.user_id: r["count"] for r in result} == {u: min(10, songs - n) for u, n in played.items() if n < songs}


def test_ranks_that_do_not_settle_are_an_error(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, edges, max_iterations=3)
