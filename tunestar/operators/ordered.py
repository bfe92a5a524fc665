"""Ordered scans per key that stay parallel when one key is hot.

A plain window partitioned by user puts all of one user's rows in one task;
with one user holding a third of the data that task becomes the job.  These
operators partition each key's timeline into fixed time slices instead:

1. within (key, slice), a window gives each row its neighbour;
2. the boundary rows of each slice are found with one aggregate per
   (key, slice), and a small window over those aggregates (one row per
   non-empty slice of a key) links each slice to the neighbouring slice;
3. rows with no neighbour in their own slice take it from the linked slice.

Running sums work the same way: a running sum within the slice plus the
prefix sum of earlier slices' totals.  Every shuffle is keyed by
(key, slice), so a hot key is spread over as many tasks as it has slices.
Callers materialize the (narrow) input once, since each operator reads it in
two branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_COL = "_slice"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def with_time_slice(df: DataFrame, ts: str, slice_seconds: int) -> DataFrame:
    """Add the slice number of `ts`: whole `slice_seconds` since the epoch."""
    seconds = F.timestamp_diff("SECOND", _epoch(), F.col(ts))
    return df.withColumn(SLICE_COL, F.floor(seconds / F.lit(slice_seconds)).cast("bigint"))


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    out: str,
    direction: str = "previous",
    ts: str | None = None,
    slice_seconds: int = 3600,
) -> DataFrame:
    """Add struct column `out` holding `values` of the previous (or next) row
    of the same key in `order` (ascending; the first entry is the timestamp
    that defines the slices).  NULL for a key's first (or last) row."""
    ts = ts or order[0]
    sliced = df if SLICE_COL in df.columns else with_time_slice(df, ts, slice_seconds)
    order_cols = [F.col(c) for c in order]
    payload = F.struct(*[F.col(c) for c in values])
    rank_key = F.struct(*order_cols)
    w_in = Window.partitionBy(*keys, SLICE_COL).orderBy(*order_cols)
    w_slices = Window.partitionBy(*keys).orderBy(SLICE_COL)

    if direction == "previous":
        inside = F.lag(payload, 1).over(w_in)
        boundary = F.max_by(payload, rank_key)  # the slice's last row
        linked = F.lag(F.col("_edge"), 1).over(w_slices)
    elif direction == "next":
        inside = F.lead(payload, 1).over(w_in)
        boundary = F.min_by(payload, rank_key)  # the slice's first row
        linked = F.lead(F.col("_edge"), 1).over(w_slices)
    else:
        raise ValueError(direction)

    edges = (
        sliced.groupBy(*keys, SLICE_COL)
        .agg(boundary.alias("_edge"))
        .select(*keys, SLICE_COL, linked.alias("_linked"))
    )
    with_inside = sliced.withColumn("_inside", inside)
    joined = with_inside.join(edges, [*keys, SLICE_COL], "left")
    result = joined.withColumn(out, F.coalesce(F.col("_inside"), F.col("_linked"))).drop("_inside", "_linked")
    return result if SLICE_COL in df.columns else result.drop(SLICE_COL)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    ts: str | None = None,
    slice_seconds: int = 3600,
) -> DataFrame:
    """Add `out`: the running sum of `value` per key in `order`, this row and
    those that tie with it included."""
    ts = ts or order[0]
    sliced = df if SLICE_COL in df.columns else with_time_slice(df, ts, slice_seconds)
    sliced = sliced.withColumn("_v", value)
    # A RANGE frame gives rows that tie in `order` the same sum.
    w_in = Window.partitionBy(*keys, SLICE_COL).orderBy(*[F.col(c) for c in order]).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_slices = Window.partitionBy(*keys).orderBy(SLICE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(*keys, SLICE_COL)
        .agg(F.sum("_v").alias("_total"))
        .select(*keys, SLICE_COL, F.coalesce(F.sum("_total").over(w_slices), F.lit(0)).alias("_offset"))
    )
    result = (
        sliced.withColumn("_in", F.sum("_v").over(w_in))
        .join(offsets, [*keys, SLICE_COL], "left")
        .withColumn(out, F.col("_offset") + F.col("_in"))
        .drop("_v", "_in", "_offset")
    )
    return result if SLICE_COL in df.columns else result.drop(SLICE_COL)


def merge_sessions(parts: DataFrame, key: str, gap_seconds: int, out: str = "session_no") -> DataFrame:
    """Join a key's session parts (session_start, session_end, n) that lie at
    most `gap_seconds` apart, and number the sessions 1, 2, ... in time order."""
    earlier = Window.partitionBy(key).orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("session_end").over(earlier)
    gap = F.timestamp_diff("MICROSECOND", reached, F.col("session_start"))
    starts = F.when(reached.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    so_far = Window.partitionBy(key).orderBy("session_start", "session_end").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = parts.withColumn("_starts", starts).withColumn(out, F.sum("_starts").over(so_far))
    return numbered.groupBy(key, out).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n")
    )


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, out: str = "session_no", slice_seconds: int = 3600) -> DataFrame:
    """Sessions of each key: key, `out`, session_start, session_end and n (rows).

    A session ends where more than `gap_seconds` pass before the next row.  Rows
    are first joined to parts within each time slice, in one shuffle that
    spreads a busy key over its slices; then the few parts are joined per key.
    """
    inside = Window.partitionBy(key, SLICE_COL).orderBy(ts)
    gap = F.timestamp_diff("MICROSECOND", F.lag(ts).over(inside), F.col(ts))
    flagged = with_time_slice(df, ts, slice_seconds).withColumn("_starts", F.when(gap > gap_seconds * 1_000_000, 1).otherwise(0))
    so_far = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        flagged.withColumn("_part", F.sum("_starts").over(so_far))
        .groupBy(key, SLICE_COL, "_part")
        .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n"))
    )
    return merge_sessions(parts, key, gap_seconds, out)
