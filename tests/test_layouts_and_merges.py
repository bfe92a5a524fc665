"""Stored layouts, batch merges, approximate answers and sampling."""

from __future__ import annotations

import math
import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir
from tunestar import jobs
from tunestar.operators import star as S
from tunestar.operators.star import FACT_COLUMNS


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_bucketed_fact_round_trip_and_join_without_exchange(spark):
    d = data_dir("sf0.01")
    stored = jobs.write_songplays_bucketed(spark, d, buckets=4)
    events, songs = jobs.T.listen_events(spark, d), jobs.T.song_catalog(spark, d)
    assert_same_bag(spark_rows(stored, FACT_COLUMNS), spark_rows(S.songplay_rows(events, songs), FACT_COLUMNS), "fact")
    assert stored.select("songplay_id").distinct().count() == stored.count()
    files = [f for f in stored.inputFiles()]
    assert len(files) <= 4
    for f in files:  # each bucket file holds its artists only and in order
        ids = pq.read_table(_local(f), columns=["artist_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stored.alias("a").join(stored.alias("b"), "artist_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange" not in plan


def test_time_sorted_files_cover_disjoint_ranges(spark):
    stored = jobs.write_time_sorted(spark, data_dir("sf0.01"), partitions=4)
    ranges = []
    for f in stored.inputFiles():
        ts = pq.read_table(_local(f), columns=["start_time"]).column(0).to_pylist()
        assert ts == sorted(ts)
        ranges.append((ts[0], ts[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert stored.count() == S.build_dm_time(jobs.T.listen_events(spark, data_dir("sf0.01"))).count()


def test_partitioned_export_counts(spark):
    counts = jobs.write_songplays_partitioned(spark, data_dir("sf0.01")).collect()
    fact = jobs.build_ft_songplays(spark, data_dir("sf0.01"))
    assert sum(r.n_rows for r in counts) == fact.count()
    expected = {(r.y, r.m): r.n for r in fact.groupBy(F.year("start_time").alias("y"), F.month("start_time").alias("m")).agg(F.count("*").alias("n")).collect()}
    assert {(r.year, r.month): r.n_rows for r in counts} == expected


def _batches(events):
    """Overlapping and repeated batches of the same log."""
    cut1, cut2 = "2018-12-20", "2019-01-05"
    return [
        events.where(F.col("ts") < cut2),
        events.where(F.col("ts") >= cut1),
        events.where(F.col("ts") < cut1),
        events.where(F.col("ts").isNull()),
    ]
