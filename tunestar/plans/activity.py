"""Listening-activity analytics over the staging log.

Distinct counts are computed in two aggregation levels (first per
(group, user), then per group) so every level has a map-side partial
aggregate and no key's rows are gathered in one task.  "Distinct plays" are
whole-row distinct play records: exact re-deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.time import iso_week_start, weekday_name, weekday_sunday0
from tunestar.operators.ordered import gap_sessions, neighbour
from tunestar.operators.star import is_play
from tunestar.operators.topk import top_k_per_group
from tunestar.session import materialize


def distinct_plays(events: DataFrame) -> DataFrame:
    """Play records (known user, page 'NextSong') with exact repeats removed.

    The filter runs before the DISTINCT so only plays are shuffled.
    """
    return events.where(is_play()).distinct()


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def with_grand_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the single row of `totals` to every row of `df`.

    An equi-join on a constant key with the one-row side broadcast; its size
    is exactly one row.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def daily_active_users(events: DataFrame) -> DataFrame:
    per_user = (
        events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("activity_date"), "userId")
        .agg(F.max((F.col("page") == "NextSong").cast("int")).alias("_listened"))
    )
    return per_user.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("_listened") == 1).cast("bigint").alias("listening_users"),
    )


def hourly_plays(events: DataFrame) -> DataFrame:
    plays = distinct_plays(events).select(F.hour("ts").cast("int").alias("hour"), "userId").where(F.col("hour").isNotNull())
    per_user = plays.groupBy("hour", "userId").agg(_count("_n"))
    return per_user.groupBy("hour").agg(F.sum("_n").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("users"))


def weekday_plays(events: DataFrame) -> DataFrame:
    plays = distinct_plays(events).where(F.col("ts").isNotNull())
    return plays.groupBy(weekday_sunday0(F.col("ts")).alias("weekday")).agg(_count("plays")).select(
        "weekday", weekday_name(F.col("weekday")).alias("day_name"), "plays"
    )


def session_summary(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()).distinct()
    play = F.col("page") == "NextSong"
    return rows.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(play).cast("bigint").alias("n_plays"),
        F.count_distinct(F.when(play, F.col("song")), F.col("artist")).alias("n_songs"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        (F.timestamp_diff("MICROSECOND", F.min("ts"), F.max("ts")) / F.lit(1_000_000.0)).alias("duration_s"),
    )


def sessionize_by_gap(events: DataFrame, gap_minutes: int = 30, slice_seconds: int = 3600) -> DataFrame:
    plays = distinct_plays(events).where(F.col("ts").isNotNull()).select("userId", "ts")
    sessions = gap_sessions(plays, "userId", "ts", gap_minutes * 60, "session_no", slice_seconds)
    return sessions.select(
        F.col("userId").alias("user_id"),
        F.col("session_no").cast("int").alias("session_no"),
        "session_start",
        "session_end",
        F.col("n").alias("n_plays"),
    )


def _song_plays(events: DataFrame) -> DataFrame:
    return distinct_plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())


def top_songs_per_day(events: DataFrame, k: int = 3) -> DataFrame:
    counts = (
        _song_plays(events)
        .where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("play_date"), "song", "artist")
        .agg(_count("plays"))
    )
    top = top_k_per_group(
        counts, ["play_date"], [F.desc("plays"), F.asc("song"), F.asc("artist")], k, ["song", "artist"]
    )
    return top.select("play_date", "rank", "song", "artist", "plays")


def top_artist_per_location(events: DataFrame) -> DataFrame:
    counts = (
        distinct_plays(events)
        .where(F.col("location").isNotNull() & F.col("artist").isNotNull())
        .groupBy("location", "artist")
        .agg(_count("plays"))
    )
    top = top_k_per_group(counts, ["location"], [F.desc("plays"), F.asc("artist")], 1, ["artist"])
    return top.select("location", "artist", "plays")


def level_plays_daily(events: DataFrame) -> DataFrame:
    plays = distinct_plays(events).where(F.col("ts").isNotNull())
    per_user = plays.groupBy(F.to_date("ts").alias("play_date"), "level", "userId").agg(_count("_n"))
    return per_user.groupBy("play_date", "level").agg(
        F.sum("_n").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("users")
    )


def user_listening_time(events: DataFrame) -> DataFrame:
    return distinct_plays(events).groupBy(F.col("userId").alias("user_id")).agg(
        _count("n_plays"),
        F.sum("length").alias("listen_seconds"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
    )


def page_counts(events: DataFrame) -> DataFrame:
    per_user = events.groupBy("page", "userId").agg(_count("_n"))
    return per_user.groupBy("page").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count("userId").alias("n_users"),
        F.coalesce(F.sum(F.when(F.col("userId").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_anonymous"),
    )


def new_listeners_daily(events: DataFrame) -> DataFrame:
    first = events.where(is_play() & F.col("ts").isNotNull()).groupBy("userId").agg(F.min("ts").alias("_first"))
    return first.groupBy(F.to_date("_first").alias("first_date")).agg(_count("new_users"))


def subscription_changes_daily(events: DataFrame) -> DataFrame:
    changes = (
        events.where(F.col("userId").isNotNull() & F.col("page").isin("Submit Upgrade", "Submit Downgrade"))
        .distinct()
        .where(F.col("ts").isNotNull())
    )
    up = F.col("page") == "Submit Upgrade"
    down = F.col("page") == "Submit Downgrade"
    per_user = changes.groupBy(F.to_date("ts").alias("change_date"), "userId").agg(
        F.count_if(up).alias("_up"), F.count_if(down).alias("_down")
    )
    return per_user.groupBy("change_date").agg(
        F.sum("_up").cast("bigint").alias("upgrades"),
        F.sum("_down").cast("bigint").alias("downgrades"),
        F.count_if(F.col("_up") > 0).cast("bigint").alias("upgrade_users"),
        F.count_if(F.col("_down") > 0).cast("bigint").alias("downgrade_users"),
    )


def heavy_listeners(events: DataFrame, k: int = 100) -> DataFrame:
    # One row per user, read twice (top k and total): computed once.
    per_user = materialize(distinct_plays(events).groupBy(F.col("userId").alias("user_id")).agg(_count("plays")))
    total = per_user.agg(F.sum("plays").alias("_total"))
    top = per_user.orderBy(F.desc("plays"), F.asc("user_id")).limit(k)
    ranked = with_grand_total(top, total)
    # At most k rows remain, so one ordered window numbers them cheaply.
    w = Window.orderBy(F.desc("plays"), F.asc("user_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "plays",
        (F.col("plays") / F.col("_total")).alias("share"),
    )


def repeat_listens(events: DataFrame) -> DataFrame:
    return (
        _song_plays(events)
        .groupBy(F.col("userId").alias("user_id"), "song", "artist")
        .agg(_count("plays"), F.min("ts").alias("first_play"), F.max("ts").alias("last_play"))
        .where(F.col("plays") >= 2)
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    # One row per (user, active week), read three times: computed once.
    weeks = materialize(
        events.where(is_play() & F.col("ts").isNotNull())
        .select("userId", iso_week_start(F.col("ts")).alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(_count("cohort_size"))
    active = weeks.join(cohorts, "userId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        active.groupBy("cohort_week", "week_offset")
        .agg(_count("users"))
        .join(sizes, "cohort_week")
        .select("cohort_week", "week_offset", "users", "cohort_size")
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    rows = events.distinct().where(F.col("ts").isNotNull())
    return (
        rows.groupBy(F.to_date("ts").alias("event_date"))
        .agg(_count("n_rows"), F.count_if(F.col("status") == 404).cast("bigint").alias("n_errors"))
        .withColumn("error_rate", F.col("n_errors") / F.col("n_rows"))
    )


def song_transitions(events: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Direct song-to-song transitions within sessions, in (ts, itemInSession)
    order; rows equal in both are ordered by song and artist."""
    plays = (
        distinct_plays(events)
        .where(F.col("sessionId").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .where(F.col("ts").isNotNull())
        .select("userId", "sessionId", "ts", "itemInSession", "song", "artist")
    )
    linked = neighbour(
        materialize(plays), ["userId", "sessionId"], ["ts", "itemInSession", "song", "artist"], ["song", "artist"], "_prev", "previous",
        slice_seconds=slice_seconds,
    )
    return (
        linked.where(F.col("_prev").isNotNull())
        .groupBy(
            F.col("_prev.song").alias("from_song"),
            F.col("_prev.artist").alias("from_artist"),
            F.col("song").alias("to_song"),
            F.col("artist").alias("to_artist"),
        )
        .agg(_count("n"))
    )


def churned_users(events: DataFrame) -> DataFrame:
    known = events.where(F.col("userId").isNotNull())
    churn = (
        known.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(F.min(F.struct("ts", "level")).alias("_first"))
        .select("user_id", F.col("_first.ts").alias("churn_time"), F.col("_first.level").alias("level"))
    )
    plays = known.where(F.col("page") == "NextSong").distinct().select(F.col("userId").alias("user_id"), "ts")
    before = (
        plays.join(churn.select("user_id", "churn_time"), "user_id")
        .where(F.col("ts") < F.col("churn_time"))
        .groupBy("user_id")
        .agg(_count("plays_before"))
    )
    return (
        churn.join(before, "user_id", "left")
        .select("user_id", "churn_time", "level", F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"))
    )


def user_level_history(events: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    rows = (
        events.where(is_play() & F.col("level").isNotNull() & F.col("ts").isNotNull())
        .select("userId", "ts", "level")
        .distinct()
    )
    prev = neighbour(materialize(rows), ["userId"], ["ts", "level"], ["level"], "_prev", "previous", slice_seconds=slice_seconds)
    starts = materialize(
        prev.where(F.col("_prev").isNull() | (F.col("_prev.level") != F.col("level"))).select("userId", "ts", "level")
    )
    nxt = neighbour(starts, ["userId"], ["ts", "level"], ["ts"], "_next", "next", slice_seconds=slice_seconds)
    return nxt.select(
        F.col("userId").alias("user_id"),
        "level",
        F.col("ts").alias("valid_from"),
        F.col("_next.ts").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


# The analytics in plain SQL (DuckDB dialect) over the staging views.
_DISTINCT_PLAYS = "(SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong')"
_WEEKDAYS = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday']"

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AS DATE) AS activity_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong') AS listening_users
FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

HOURLY_PLAYS_SQL = f"""
SELECT CAST(hour(ts) AS INT) AS hour, count(*) AS plays, count(DISTINCT userId) AS users
FROM {_DISTINCT_PLAYS} WHERE ts IS NOT NULL GROUP BY 1
"""

WEEKDAY_PLAYS_SQL = f"""
SELECT CAST(dayofweek(ts) AS INT) AS weekday, {_WEEKDAYS}[dayofweek(ts) + 1] AS day_name, count(*) AS plays
FROM {_DISTINCT_PLAYS} WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, count(*) AS n_events,
       count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS n_songs,
       min(ts) AS session_start, max(ts) AS session_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL)
GROUP BY 1, 2
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH p AS (SELECT userId, ts FROM {_DISTINCT_PLAYS} WHERE ts IS NOT NULL),
g AS (SELECT userId, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts)),
n AS (SELECT userId, ts, sum(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT userId AS user_id, CAST(session_no AS INT) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS n_plays
FROM n GROUP BY 1, 2
"""

TOP_SONGS_PER_DAY_SQL = f"""
WITH c AS (SELECT CAST(ts AS DATE) AS play_date, song, artist, count(*) AS plays FROM {_DISTINCT_PLAYS}
           WHERE song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song, artist) AS INT) AS rank FROM c)
SELECT play_date, rank, song, artist, plays FROM r WHERE rank <= 3
"""

TOP_ARTIST_PER_LOCATION_SQL = f"""
WITH c AS (SELECT location, artist, count(*) AS plays FROM {_DISTINCT_PLAYS}
           WHERE location IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT location, artist, plays FROM
  (SELECT *, row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist) AS r FROM c) WHERE r = 1
"""

LEVEL_PLAYS_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT userId) AS users
FROM {_DISTINCT_PLAYS} WHERE ts IS NOT NULL GROUP BY 1, 2
"""

USER_LISTENING_TIME_SQL = f"""
SELECT userId AS user_id, count(*) AS n_plays, sum(length) AS listen_seconds, min(ts) AS first_play, max(ts) AS last_play
FROM {_DISTINCT_PLAYS} GROUP BY 1
"""

PAGE_COUNTS_SQL = """
SELECT page, count(*) AS n_rows, count(DISTINCT userId) AS n_users, count(*) FILTER (WHERE userId IS NULL) AS n_anonymous
FROM listen_events GROUP BY page
"""

NEW_LISTENERS_DAILY_SQL = """
SELECT CAST(f AS DATE) AS first_date, count(*) AS new_users
FROM (SELECT userId, min(ts) AS f FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong' AND ts IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

SUBSCRIPTION_CHANGES_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS change_date,
       count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(DISTINCT userId) FILTER (WHERE page = 'Submit Upgrade') AS upgrade_users,
       count(DISTINCT userId) FILTER (WHERE page = 'Submit Downgrade') AS downgrade_users
FROM (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL)
WHERE page IN ('Submit Upgrade', 'Submit Downgrade') AND ts IS NOT NULL GROUP BY 1
"""

HEAVY_LISTENERS_SQL = f"""
WITH c AS (SELECT userId AS user_id, count(*) AS plays FROM {_DISTINCT_PLAYS} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INT) AS rank, user_id, plays,
       plays / (SELECT sum(plays) FROM c) AS share
FROM c ORDER BY plays DESC, user_id LIMIT 100
"""

REPEAT_LISTENS_SQL = f"""
SELECT userId AS user_id, song, artist, count(*) AS plays, min(ts) AS first_play, max(ts) AS last_play
FROM {_DISTINCT_PLAYS} WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', ts) AS DATE) AS week
           FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong' AND ts IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INT) AS week_offset, count(*) AS users, s.cohort_size
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 4
"""

ERROR_RATE_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS event_date, count(*) AS n_rows, count(*) FILTER (WHERE status = 404) AS n_errors,
       n_errors / n_rows AS error_rate
FROM (SELECT DISTINCT * FROM listen_events) WHERE ts IS NOT NULL GROUP BY 1
"""

SONG_TRANSITIONS_SQL = f"""
WITH p AS (SELECT * FROM {_DISTINCT_PLAYS} WHERE sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist, song AS to_song, artist AS to_artist,
             lag(ts) OVER w AS prev_ts
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts NULLS FIRST, itemInSession NULLS FIRST, song, artist))
SELECT from_song, from_artist, to_song, to_artist, count(*) AS n FROM t WHERE prev_ts IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CHURNED_USERS_SQL = """
WITH cc AS (SELECT userId, ts, level FROM listen_events
            WHERE userId IS NOT NULL AND page = 'Cancellation Confirmation' AND ts IS NOT NULL),
c AS (SELECT userId, min(ts) AS churn_time FROM cc GROUP BY 1),
l AS (SELECT c.userId, c.churn_time, min(cc.level) AS level FROM c JOIN cc ON cc.userId = c.userId AND cc.ts = c.churn_time
      GROUP BY 1, 2),
p AS (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong')
SELECT l.userId AS user_id, l.churn_time, l.level,
       (SELECT count(*) FROM p WHERE p.userId = l.userId AND p.ts < l.churn_time) AS plays_before
FROM l
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_events
           WHERE userId IS NOT NULL AND page = 'NextSong' AND level IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r),
b AS (SELECT userId, ts, level FROM s WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, ts AS valid_from, lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) IS NULL AS is_current
FROM b
"""


def artist_transition_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of direct listening transitions between artists.

    Nodes are the distinct artist texts among plays; an edge A -> B counts the
    transitions (as in song_transitions) from A to a different artist B.
    """
    nodes = distinct_plays(events).where(F.col("artist").isNotNull()).select(F.col("artist").alias("node")).distinct()
    moves = song_transitions(events)
    edges = (
        moves.where(F.col("from_artist") != F.col("to_artist"))
        .groupBy(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst"))
        .agg(F.sum("n").cast("double").alias("weight"))
    )
    return nodes, edges


def artist_transitions(events: DataFrame) -> DataFrame:
    """Weighted artist-to-artist transitions: direct moves between different
    artists within sessions, the edges of the artist influence graph."""
    _, edges = artist_transition_graph(events)
    return edges.select(
        F.col("src").alias("from_artist"), F.col("dst").alias("to_artist"), F.col("weight").cast("bigint").alias("transitions")
    )


def user_session_stats(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, over sessions derived by a play gap over `gap_minutes`: the
    number of sessions, plays per session and the mean and longest session
    length in seconds."""
    sessions = sessionize_by_gap(events, gap_minutes)
    length = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / F.lit(1_000_000.0)
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("n_plays") / F.count(F.lit(1))).alias("plays_per_session"),
        F.avg(length).alias("mean_session_s"),
        F.max(length).alias("longest_session_s"),
    )


ARTIST_TRANSITIONS_SQL = f"""
WITH t AS ({SONG_TRANSITIONS_SQL})
SELECT from_artist, to_artist, CAST(sum(n) AS BIGINT) AS transitions FROM t WHERE from_artist <> to_artist GROUP BY 1, 2
"""

USER_SESSION_STATS_SQL = f"""
WITH s AS ({SESSIONIZE_BY_GAP_SQL})
SELECT user_id, count(*) AS sessions, sum(n_plays) / count(*) AS plays_per_session,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_session_s,
       max((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS longest_session_s
FROM s GROUP BY user_id
"""
