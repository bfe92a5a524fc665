"""Weekly charts, skips, returning listeners, session lengths and peak load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.time import iso_week_start
from tunestar.operators.ordered import running_sum
from tunestar.operators.star import is_play
from tunestar.operators.topk import top_k_per_group
from tunestar.plans.activity import SESSIONIZE_BY_GAP_SQL, distinct_plays, sessionize_by_gap

PERCENTS = (10, 25, 50, 75, 90, 99)


def weekly_song_chart(events: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most-played songs of each week, with each song's place the week
    before, its weeks on the chart so far and its best place in them."""
    plays = distinct_plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("ts").isNotNull())
    counts = plays.groupBy(iso_week_start(F.col("ts")).alias("week"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.desc("plays"), F.asc("song"), F.asc("artist")]
    chart = top_k_per_group(counts, ["week"], order, k, ["song", "artist"]).withColumnRenamed("rank", "position")
    weeks = Window.partitionBy("song", "artist").orderBy("week")
    last = F.lag(F.struct("week", "position")).over(weeks)
    return chart.select(
        "week",
        "position",
        "song",
        "artist",
        "plays",
        F.when(last["week"] == F.date_sub("week", 7), last["position"]).alias("previous_position"),
        F.count(F.lit(1)).over(weeks).cast("int").alias("weeks_on_chart"),
        F.min("position").over(weeks).alias("best_position"),
    )


def skip_rate_by_song(events: DataFrame, seconds: int = 30) -> DataFrame:
    """Per song: plays, and how many were followed by another play of the same
    session within `seconds`."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    soon = Window.partitionBy("userId", "sessionId").orderBy("_at").rangeBetween(1, seconds * 1_000_000)
    plays = distinct_plays(events).where(F.col("sessionId").isNotNull()).withColumn("_at", micros)
    skipped = F.col("_at").isNotNull() & (F.count(F.lit(1)).over(soon) > 0)
    return (
        plays.select("song", "artist", skipped.alias("_skipped"))
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if("_skipped").cast("bigint").alias("skips"))
        .withColumn("skip_rate", F.col("skips") / F.col("plays"))
    )


def artist_retention(events: DataFrame) -> DataFrame:
    """Per artist: listeners, and those who came back in a later week than their first."""
    week = iso_week_start(F.col("ts"))
    pairs = events.where(is_play() & F.col("artist").isNotNull()).groupBy("artist", "userId").agg(
        (F.max(week) > F.min(week)).alias("_returned")
    )
    return (
        pairs.groupBy("artist")
        .agg(F.count(F.lit(1)).alias("listeners"), F.count_if("_returned").cast("bigint").alias("returned"))
        .withColumn("retention", F.col("returned") / F.col("listeners"))
    )


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """`group`, percent, `value`: the smallest value that at least percent % of
    the group's values don't exceed.

    Values are counted by their whole part first; only the counts are put in
    order, and then only the values that share the wanted one's whole part.
    """
    wanted = F.explode(F.array(*[F.lit(p) for p in percents]))
    whole = df.select(group, value, F.floor(value).alias("_whole"))
    counts = whole.groupBy(group, "_whole").agg(F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy(group).orderBy("_whole")
    ranked = counts.withColumn("_end", F.sum("_n").over(so_far)).withColumn("_total", F.sum("_n").over(Window.partitionBy(group)))
    rank = F.ceil(F.col("percent") * F.col("_total") / 100)
    holding = ranked.withColumn("percent", wanted).where((rank <= F.col("_end")) & (rank > F.col("_end") - F.col("_n")))
    near = whole.groupBy(group, "_whole", value).agg(F.count(F.lit(1)).alias("_same"))
    inside = Window.partitionBy(group, "percent").orderBy(value)
    return (
        near.join(holding.withColumn("_rank", rank - (F.col("_end") - F.col("_n"))), [group, "_whole"])
        .withColumn("_upto", F.sum("_same").over(inside))
        .where(F.col("_upto") >= F.col("_rank"))
        .groupBy(group, "percent")
        .agg(F.min(value).alias(value))
    )


def session_length_distribution(events: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Percentiles of session length and plays, per level of the session's first play."""
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / F.lit(1_000_000.0)
    sessions = sessionize_by_gap(events).select("user_id", "session_start", length.alias("length_s"), F.col("n_plays").alias("plays"))
    levels = events.where(is_play()).groupBy(F.col("userId").alias("user_id"), F.col("ts").alias("session_start")).agg(F.max("level").alias("level"))
    levelled = sessions.join(levels, ["user_id", "session_start"])
    sizes = levelled.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"))
    lengths = exact_percentiles(levelled, "level", "length_s", percents)
    plays = exact_percentiles(levelled, "level", "plays", percents)
    return sizes.join(lengths, "level").join(plays, ["level", "percent"]).select("level", "percent", "sessions", "length_s", "plays")


def streaming_spans(events: DataFrame) -> DataFrame:
    """userId, sessionId, start, end: when each session streams, in spans that don't overlap."""
    end = F.timestamp_add("MICROSECOND", F.round(F.col("length") * 1_000_000).cast("bigint"), F.col("ts"))
    plays = events.where(is_play() & F.col("ts").isNotNull() & (F.col("length") > 0)).select(
        "userId", F.coalesce("sessionId", F.lit(-1)).alias("sessionId"), F.col("ts").alias("start"), end.alias("end")
    )
    earlier = Window.partitionBy("userId", "sessionId").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What an earlier play of the session already covers is cut off.
    return plays.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where(F.col("start") < F.col("end"))


def peak_concurrent_streams(events: DataFrame) -> DataFrame:
    """Per date: the most sessions that stream at one moment, and the first such moment."""
    new = streaming_spans(events)
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))
    midnight = F.explode(F.sequence(F.to_date("start"), F.to_date(last))).alias("day")
    days = new.select("start", "end", midnight).select(
        F.greatest("start", F.col("day").cast("timestamp_ntz")).alias("start"),
        F.least("end", F.date_add("day", 1).cast("timestamp_ntz")).alias("end"),
    )
    changes = days.select(F.col("start").alias("at"), F.lit(1).alias("change")).union(days.select("end", F.lit(-1)))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"))
    streaming = running_sum(moments, [], ["at"], F.col("change"), "streams").where(F.col("streams") > 0)
    return (
        streaming.groupBy(F.to_date("at").alias("stream_date"), "streams")
        .agg(F.min("at").alias("at"))
        .groupBy("stream_date")
        .agg(F.max(F.struct("streams", "at")).alias("_peak"))
        .select("stream_date", F.col("_peak.streams").alias("peak_streams"), F.col("_peak.at").alias("peak_time"))
    )


_PLAYS = "(SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong')"

WEEKLY_SONG_CHART_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, song, artist, count(*) AS plays FROM {_PLAYS}
           WHERE song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song, artist) AS INT) AS position FROM c),
t AS (SELECT * FROM r WHERE position <= 10)
SELECT week, position, song, artist, plays,
       (SELECT p.position FROM t p WHERE p.song = t.song AND p.artist = t.artist AND p.week = t.week - 7) AS previous_position,
       CAST((SELECT count(*) FROM t p WHERE p.song = t.song AND p.artist = t.artist AND p.week <= t.week) AS INT) AS weeks_on_chart,
       (SELECT min(p.position) FROM t p WHERE p.song = t.song AND p.artist = t.artist AND p.week <= t.week) AS best_position
FROM t
"""

SKIP_RATE_BY_SONG_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS id FROM {_PLAYS} WHERE sessionId IS NOT NULL),
s AS (SELECT DISTINCT a.id FROM p a JOIN p b ON a.userId = b.userId AND a.sessionId = b.sessionId
      AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 30 SECOND)
SELECT song, artist, count(*) AS plays, count(s.id) AS skips, count(s.id) / count(*) AS skip_rate
FROM p LEFT JOIN s USING (id) WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2
"""

ARTIST_RETENTION_SQL = f"""
WITH l AS (SELECT artist, userId, count(DISTINCT date_trunc('week', ts)) > 1 AS back FROM {_PLAYS} WHERE artist IS NOT NULL GROUP BY 1, 2)
SELECT artist, count(*) AS listeners, count(*) FILTER (WHERE back) AS returned, returned / listeners AS retention FROM l GROUP BY 1
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS ({SESSIONIZE_BY_GAP_SQL}),
l AS (SELECT s.*, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS length_s,
             (SELECT max(level) FROM {_PLAYS} p WHERE p.userId = s.user_id AND p.ts = s.session_start) AS level FROM s),
p AS (SELECT unnest([10, 25, 50, 75, 90, 99]) AS percent)
SELECT g.level, p.percent, g.sessions,
       (SELECT min(a.length_s) FROM l a WHERE a.level = g.level
        AND 100 * (SELECT count(*) FROM l b WHERE b.level = g.level AND b.length_s <= a.length_s) >= p.percent * g.sessions) AS length_s,
       (SELECT min(a.n_plays) FROM l a WHERE a.level = g.level
        AND 100 * (SELECT count(*) FROM l b WHERE b.level = g.level AND b.n_plays <= a.n_plays) >= p.percent * g.sessions) AS plays
FROM (SELECT level, count(*) AS sessions FROM l GROUP BY 1) g, p
"""
