"""Structured Streaming over the activity log.

Each job reads a folder of files as a stream, keeps its progress in a
checkpoint folder, and writes a sink that a restart from the same checkpoint
continues without loss or duplication:

* File sinks (append mode) are exactly-once through their own commit log.
* `foreachBatch` sinks write each micro-batch once, to a folder named by its
  batch id; a batch replayed after a failure finds its output committed and
  does not add it again.

Event time is the log's UTC wall-clock `ts`; the allowed lateness is a
watermark (3 days by default).  Windowed and session results are appended
once final; `*_result` readers add, for bounded replays that have reached the
end of their input, the windows or sessions that the watermark has not yet
closed, computed in batch from the same source files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunestar.functions.time import hour_start, instant_to_ntz, ntz_to_instant
from tunestar.operators.ordered import gap_sessions, merge_sessions
from tunestar.operators.star import is_play
from tunestar.schema import STAGING_EVENTS
from tunestar.session import new_workspace
from tunestar.sources import json_load as J
from tunestar.sources.files import read_batches, write_once
from tunestar.warehouse.merge import LatestUsersTable

EVENT_SCHEMA = ", ".join(f"`{c.name}` {c.data_type}" for c in STAGING_EVENTS.columns)
LINE_SCHEMA = "path string, line_no int, line string"
LATENESS = "3 days"


# --- sources ------------------------------------------------------------------


def event_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Typed log rows (staging_events shape) arriving as Parquet files in `folder`."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Raw log lines (path, line_no, line) arriving as Parquet files in `folder`."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("_event_time", ntz_to_instant(F.col("ts"))).withWatermark("_event_time", LATENESS)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _per_batch_folder(path: str, write: Callable[[DataFrame, str], None]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{path}/batch={batch_id}")

    return sink


def _write_batch(df: DataFrame, folder: str) -> None:
    write_once(df, folder)


# --- ingest -------------------------------------------------------------------


def ingest_log_stream(lines: DataFrame, staging: str, quarantine: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Parse raw log lines by the staging rules; append accepted rows to
    `staging` and rejected lines to `quarantine`, batch by batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        columns = ["path", "line_no", "line"]
        classified = J.parsed_once(J.classify_log_lines(batch), columns, new_workspace(batch.sparkSession, "parsed-stream"))
        _write_batch(J.accepted_rows(classified, STAGING_EVENTS), f"{staging}/batch={batch_id}")
        _write_batch(J.rejected_rows(classified, columns), f"{quarantine}/batch={batch_id}")

    return _start(lines.writeStream.foreachBatch(sink), checkpoint, once)


# --- de-duplication -------------------------------------------------------------


def dedup_event_stream(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each distinct row once.  State for a row is kept until the
    watermark passes its ts, so a repeat arriving within the lateness is
    dropped and the state stays bounded."""
    distinct = _with_event_time(events).dropDuplicates([*STAGING_EVENTS.column_names, "_event_time"])
    out = distinct.select(*STAGING_EVENTS.column_names)
    return _start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)


# --- hourly plays -----------------------------------------------------------------


def plays_per_hour_stream(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Plays per one-hour event-time window, appended once the watermark closes the window."""
    counts = (
        _with_event_time(events.where(is_play()))
        .groupBy(F.window("_event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(
            instant_to_ntz(F.col("window.start")).alias("window_start"),
            instant_to_ntz(F.col("window.end")).alias("window_end"),
            "plays",
        )
    )
    return _start(counts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)


def plays_per_hour_result(spark: SparkSession, sink: str, source: DataFrame) -> DataFrame:
    """Windows emitted by the stream, plus the windows after the last emitted
    one counted in batch from the bounded source (`source`, the same rows).

    The last emitted window is read first, so the tail pass filters `ts` at
    the scan and reads only the still-open hours.
    """
    emitted = spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, plays bigint").parquet(sink)
    last_end = emitted.agg(F.max("window_end")).first()[0]
    tail_rows = source.where(is_play() & F.col("ts").isNotNull())
    if last_end is not None:
        bound = F.lit(last_end.isoformat(sep=" ")).cast("timestamp_ntz")  # text keeps it zone-free
        tail_rows = tail_rows.where(F.col("ts") >= bound)
    start = hour_start(F.col("ts"))
    tail = (
        tail_rows.groupBy(start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "plays")
    )
    return emitted.unionByName(tail)


# --- running song counts ------------------------------------------------------------


def song_play_counts_stream(events: DataFrame, changes: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running plays per (song, artist).  Each batch writes the counts it
    changed to its own folder; counts only grow, so the current count of a
    pair is the largest one written."""
    counts = events.where(is_play()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return _start(
        counts.writeStream.outputMode("update").foreachBatch(_per_batch_folder(changes, _write_batch)), checkpoint, once
    )


def song_play_counts(spark: SparkSession, changes: str) -> DataFrame:
    rows = read_batches(spark, changes, "song string, artist string, plays bigint")
    return rows.groupBy("song", "artist").agg(F.max("plays").alias("plays"))


# --- sessions -------------------------------------------------------------------------


def session_windows_stream(events: DataFrame, sink: str, checkpoint: str, gap: str = "30 minutes", once: bool = True) -> StreamingQuery:
    """Per-user gap sessions, appended once the watermark closes them.

    A play exactly `gap` after the last one still continues its session, hence
    the microsecond more.
    """
    sessions = (
        _with_event_time(events.where(is_play()))
        .groupBy(F.col("userId").alias("user_id"), F.session_window("_event_time", f"{gap} 1 microsecond").alias("_s"))
        .agg(F.count(F.lit(1)).alias("n_plays"), F.max("ts").alias("session_end"), F.min("ts").alias("session_start"))
        .select("user_id", "session_start", "session_end", "n_plays")
    )
    return _start(sessions.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)


def session_windows_result(spark: SparkSession, sink: str, source: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Closed sessions from the stream plus, for a bounded replay at its end,
    the still-open ones: each user's plays after their last closed session,
    joined to sessions in batch.  Parts of a session that meet are merged."""
    closed = spark.read.schema(
        "user_id int, session_start timestamp_ntz, session_end timestamp_ntz, n_plays bigint"
    ).parquet(sink)
    last = closed.groupBy("user_id").agg(F.max("session_end").alias("_last"))
    plays = source.where(is_play() & F.col("ts").isNotNull()).select(F.col("userId").alias("user_id"), "ts")
    rest = plays.join(last, "user_id", "left").where(F.col("_last").isNull() | (F.col("ts") > F.col("_last")))
    still_open = gap_sessions(rest.select("user_id", "ts"), "user_id", "ts", gap_minutes * 60)
    columns = ["user_id", "session_start", "session_end", "n"]
    parts = closed.withColumnRenamed("n_plays", "n").select(columns).union(still_open.select(columns))
    return merge_sessions(parts, "user_id", gap_minutes * 60).select(
        "user_id", "session_start", "session_end", F.col("n").alias("n_plays")
    )


# --- latest user attributes ---------------------------------------------------------------


def user_latest_level_stream(events: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the latest-attributes users table."""
    table = LatestUsersTable(events.sparkSession, table_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id)

    return _start(events.writeStream.foreachBatch(sink), checkpoint, once)
