"""Streaming jobs replayed in arrival order over several files, stopped
midway and restarted from their checkpoints; the final sinks must equal the
batch answers."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir
from tunestar import jobs
from tunestar.operators.ordered import gap_sessions
from tunestar.operators.star import is_play
from tunestar.sources import json_load as J
from tunestar.streaming import log_streams as streams

N_FILES = 6


def _split_in_order(src: str, folder: str, n: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path + ".tmp")
    return paths


def _publish(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


@pytest.fixture
def replay(scratch_dir):
    """A source folder filled in two steps, with the stream run after each."""

    def run(dataset: str, start_stream):
        root = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
        source = os.path.join(root, "source")
        os.makedirs(source)
        paths = _split_in_order(os.path.join(data_dir("sf0.01"), f"{dataset}.parquet"), source, N_FILES)
        _publish(paths[: N_FILES // 2])
        start_stream(source, root).awaitTermination()
        _publish(paths[N_FILES // 2:])
        start_stream(source, root).awaitTermination()
        return root, source

    return run


def _events(spark, source):
    return streams.event_stream(spark, source, "*.parquet", files_per_batch=1)


def _all_events(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "listen_events.parquet"))


def test_dedup_stream(spark, replay):
    root, _ = replay("listen_events", lambda src, r: streams.dedup_event_stream(_events(spark, src), f"{r}/out", f"{r}/cp"))
    got = spark.read.schema(streams.EVENT_SCHEMA).parquet(f"{root}/out")
    assert_same_bag(spark_rows(got), spark_rows(_all_events(spark).distinct()), "dedup")


def test_plays_per_hour_stream(spark, replay):
    root, _ = replay("listen_events", lambda src, r: streams.plays_per_hour_stream(_events(spark, src), f"{r}/out", f"{r}/cp"))
    got = streams.plays_per_hour_result(spark, f"{root}/out", _all_events(spark))
    start = F.date_trunc("hour", F.col("ts"))
    expected = (
        _all_events(spark).where(is_play())
        .groupBy(start.alias("window_start"))
        .agg(F.count("*").alias("plays"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "plays")
    )
    assert_same_bag(spark_rows(got), spark_rows(expected), "hourly")
    emitted = spark.read.parquet(f"{root}/out")
    assert emitted.count() > 0 and emitted.groupBy("window_start").count().where("count > 1").count() == 0


def test_song_play_counts_stream(spark, replay):
    root, _ = replay("listen_events", lambda src, r: streams.song_play_counts_stream(_events(spark, src), f"{r}/out", f"{r}/cp"))
    got = streams.song_play_counts(spark, f"{root}/out")
    expected = _all_events(spark).where(is_play()).groupBy("song", "artist").agg(F.count("*").alias("plays"))
    assert_same_bag(spark_rows(got), spark_rows(expected), "song counts")


def test_session_windows_stream(spark, replay):
    root, _ = replay("listen_events", lambda src, r: streams.session_windows_stream(_events(spark, src), f"{r}/out", f"{r}/cp"))
    got = streams.session_windows_result(spark, f"{root}/out", _all_events(spark))
    plays = _all_events(spark).where(is_play()).select(F.col("userId").alias("user_id"), "ts")
    expected = []
    for user, ts in sorted(map(tuple, plays.collect())):
        if not expected or expected[-1][0] != user or (ts - expected[-1][2]).total_seconds() > 1800:
            expected.append([user, ts, ts, 0])
        expected[-1][2] = ts
        expected[-1][3] += 1
    assert_same_bag(spark_rows(got), expected, "sessions")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_sessions_of_a_user_lie_apart(spark, scale):
    if not os.path.exists(data_dir(scale)):
        pytest.skip(f"no {scale} tables")
    sessions = jobs.stream_session_windows(spark, data_dir(scale)).collect()
    last = {}
    for r in sorted(sessions, key=lambda r: (r.user_id, r.session_start)):
        assert r.user_id not in last or (r.session_start - last[r.user_id]).total_seconds() > 1800
        last[r.user_id] = r.session_end
    assert sessions


def test_streams_read_a_folder_of_part_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "parts")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "listen_events.parquet")).repartition(5).write.parquet(f"{folder}/listen_events.parquet")
    for job in (jobs.stream_song_play_counts, jobs.stream_session_windows, jobs.stream_user_latest_level, jobs.stream_plays_per_hour):
        assert_same_bag(spark_rows(job(spark, folder)), spark_rows(job(spark, data_dir("sf0.001"))), job.__name__)


def test_log_ingest_stream(spark, replay):
    def start(src, r):
        lines = streams.line_stream(spark, src, "*.parquet", files_per_batch=1)
        return streams.ingest_log_stream(lines, f"{r}/staging", f"{r}/quarantine", f"{r}/cp")

    root, _ = replay("log_lines", start)
    got = streams.read_batches(spark, f"{root}/staging", streams.EVENT_SCHEMA)
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "log_lines.parquet"))
    assert_same_bag(spark_rows(got), spark_rows(J.load_staging_events(lines)), "staging")
    rejected = streams.read_batches(spark, f"{root}/quarantine", "path string, line_no int, line string, reason string")
    assert rejected.count() == J.event_load_errors(lines).count()


def test_log_ingest_keeps_no_batch_in_memory(spark, scratch_dir, monkeypatch):
    kept = []
    persist = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    root = os.path.join(scratch_dir, "ingest-memory")
    lines = streams.line_stream(spark, os.path.join(data_dir("sf0.001"), "log_lines.parque[t]"))
    streams.ingest_log_stream(lines, f"{root}/staging", f"{root}/quarantine", f"{root}/cp").awaitTermination()
    assert streams.read_batches(spark, f"{root}/staging", streams.EVENT_SCHEMA).count() > 0
    assert not kept


def test_sessionize_gap_boundary(spark):
    # A gap of exactly 30 minutes continues a session; one second more starts a new one.
    one = spark.createDataFrame([(1, "2019-01-01 00:00:00"), (1, "2019-01-01 00:30:00"), (1, "2019-01-01 01:00:01")], "u int, t string")
    one = one.select("u", F.col("t").cast("timestamp_ntz").alias("ts"))
    got = sorted((r.session_no, r.session_start.strftime("%H:%M:%S"), r.n) for r in gap_sessions(one, "u", "ts", 1800).collect())
    assert got == [(1, "00:00:00", 2), (2, "01:00:01", 1)]


def test_a_half_written_batch_is_replaced(spark, scratch_dir):
    root = os.path.join(scratch_dir, "half-written")
    source = os.path.join(data_dir("sf0.001"), "log_lines.parquet")
    expected = J.load_staging_events(spark.read.parquet(source))
    for target, rows in (("staging", expected), ("quarantine", J.event_load_errors(spark.read.parquet(source)))):
        left = f"{root}/{target}/batch=0/attempt=0"
        rows.limit(1).write.parquet(left)
        os.remove(f"{left}/_SUCCESS")  # as if the driver had stopped while it moved files into place
    assert streams.read_batches(spark, f"{root}/staging", streams.EVENT_SCHEMA).count() == 0
    lines = streams.line_stream(spark, source.replace(".parquet", ".parque[t]"))
    for _ in range(2):
        streams.ingest_log_stream(lines, f"{root}/staging", f"{root}/quarantine", f"{root}/cp").awaitTermination()
        assert_same_bag(spark_rows(streams.read_batches(spark, f"{root}/staging", streams.EVENT_SCHEMA)), spark_rows(expected), "staging")
