"""Adverts, discovery, shared accounts, upgrades and a cube for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.time import iso_week_start
from tunestar.operators.ordered import neighbour, running_sum
from tunestar.operators.star import plays
from tunestar.plans.activity import distinct_plays
from tunestar.plans.charts import streaming_spans
from tunestar.session import materialize

DIMENSIONS = ("month", "level", "gender", "location")


def advert_load_by_level(events: DataFrame) -> DataFrame:
    """Per level: adverts, hours of plays and adverts per hour (NULL without hours).
    Repeated rows count once."""
    heard = events.where(F.col("userId").isNotNull() & F.col("page").isin("Roll Advert", "NextSong")).distinct()
    hours = F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("length"))), F.lit(0.0)) / 3600
    levels = heard.groupBy("level").agg(F.count_if(F.col("page") == "Roll Advert").alias("adverts"), hours.alias("listening_hours"))
    return levels.withColumn("adverts_per_hour", F.try_divide("adverts", "listening_hours"))


def discovery_rate_weekly(events: DataFrame) -> DataFrame:
    """Per week: plays, and those that are a user's first play of the artist.

    A first play lies in the first week in which the user plays the artist, so plays
    are counted by week before they are compared.
    """
    weeks = distinct_plays(events).where("artist is not null and ts is not null").groupBy("userId", "artist", iso_week_start(F.col("ts")).alias("week"))
    counts = weeks.agg(F.count(F.lit(1)).alias("n"))
    first = F.min("week").over(Window.partitionBy("userId", "artist"))
    rate = F.col("discoveries") / F.col("plays")
    return (
        counts.withColumn("first", first)
        .groupBy("week")
        .agg(F.sum("n").alias("plays"), F.count_if(F.col("week") == F.col("first")).alias("discoveries"))
        .withColumn("discovery_rate", rate)
    )


def listening_cube(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners for every subset of month, level, gender and
    location; `grouped_by` names the subset.

    Plays are counted per user and combination first, so the 16 subsets multiply
    these counts and not the log.
    """
    counts = distinct_plays(events).groupBy(F.trunc("ts", "month").alias("month"), "level", "gender", "location", "userId").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = ", ".join(f"if(grouping({d}) = 0, '{d}', NULL)" for d in DIMENSIONS)
    per_user = counts.sparkSession.sql(
        f"SELECT concat_ws(',', {names}) AS grouped_by, {', '.join(DIMENSIONS)}, userId, sum(n) AS n "
        f"FROM {{counts}} GROUP BY userId, CUBE({', '.join(DIMENSIONS)})",
        counts=counts,
    )
    return per_user.groupBy("grouped_by", *DIMENSIONS).agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users with several sessions streaming at once: for how many seconds, in how
    many sessions at most, and since when."""
    spans = streaming_spans(events)
    changes = spans.select("userId", F.col("start").alias("at"), F.lit(1).alias("change")).union(spans.select("userId", "end", F.lit(-1)))
    moments = materialize(changes.groupBy("userId", "at").agg(F.sum("change").alias("change")))
    streams = materialize(running_sum(moments, ["userId"], ["at"], F.col("change"), "streams"))
    until = neighbour(streams, ["userId"], ["at"], ["at"], "until", direction="next")
    lasts = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until.at"))
    return (
        until.where("streams >= 2")
        .groupBy(F.col("userId").alias("user_id"))
        .agg((F.sum(lasts) / 1_000_000).alias("overlap_s"), F.max("streams").alias("max_sessions"), F.min("at").alias("first_overlap"))
    )


def time_to_upgrade(events: DataFrame) -> DataFrame:
    """How long free listeners stay free: per number of days at which some upgrade,
    the users still free until then, those who upgrade, and the share left free (the
    Kaplan-Meier estimate, which allows for users whose outcome isn't known)."""
    users = plays(events).where("ts is not null").groupBy("userId").agg(
        F.min(F.struct("ts", "level")).alias("first"), F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("paid"), F.max("ts").alias("last")
    )
    days = F.floor(F.timestamp_diff("SECOND", F.col("first.ts"), F.coalesce("paid", "last")) / 86400).cast("int")
    counts = users.where("first.level = 'free'").groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("paid").alias("upgraded"))
    # One row per day of the log at most.
    later = Window.orderBy(F.desc("days"))
    known = counts.withColumn("at_risk", F.sum("n").over(later)).where("upgraded > 0")
    free = F.product(1 - F.col("upgraded") / F.col("at_risk")).over(Window.orderBy("days"))
    return known.select("days", "at_risk", "upgraded", free.alias("free_share"))


_PLAYS = "(SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong')"

ADVERT_LOAD_BY_LEVEL_SQL = """
SELECT level, adverts, hours AS listening_hours, CASE WHEN hours > 0 THEN adverts / hours END AS adverts_per_hour
FROM (SELECT level, count(*) FILTER (page = 'Roll Advert') AS adverts,
             coalesce(sum(length) FILTER (page = 'NextSong'), 0) / 3600 AS hours
      FROM (SELECT DISTINCT * FROM listen_events WHERE userId IS NOT NULL AND page IN ('Roll Advert', 'NextSong')) GROUP BY level)
"""

DISCOVERY_RATE_WEEKLY_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week, row_number() OVER (PARTITION BY userId, artist ORDER BY ts) AS n
           FROM {_PLAYS} WHERE artist IS NOT NULL AND ts IS NOT NULL)
SELECT week, count(*) AS plays, count(*) FILTER (n = 1) AS discoveries, discoveries / plays AS discovery_rate FROM r GROUP BY week
"""

LISTENING_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(location) = 0 THEN 'location' END) AS grouped_by,
       month, level, gender, location, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM {_PLAYS})
GROUP BY CUBE (month, level, gender, location) HAVING count(*) > 0
"""

SHARED_ACCOUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT userId, coalesce(sessionId, -1) AS s, ts AS a, ts + to_microseconds(CAST(round(length * 1000000) AS BIGINT)) AS b
           FROM {_PLAYS} WHERE length > 0 AND ts IS NOT NULL),
m AS (SELECT userId, a AS t FROM p UNION SELECT userId, b FROM p),
n AS (SELECT m.userId, m.t, count(DISTINCT p.s) AS k FROM m LEFT JOIN p ON p.userId = m.userId AND p.a <= m.t AND m.t < p.b GROUP BY 1, 2),
u AS (SELECT *, lead(t) OVER (PARTITION BY userId ORDER BY t) AS next FROM n)
SELECT userId AS user_id, sum(epoch_us(next) - epoch_us(t)) / 1000000 AS overlap_s, max(k) AS max_sessions, min(t) AS first_overlap
FROM u WHERE k >= 2 GROUP BY userId
"""

TIME_TO_UPGRADE_SQL = f"""
WITH u AS (SELECT userId, min(ts) AS a, arg_min(level, (ts, level)) AS level, min(ts) FILTER (level = 'paid') AS paid, max(ts) AS b
           FROM {_PLAYS} WHERE ts IS NOT NULL GROUP BY userId),
d AS (SELECT CAST(floor((epoch_us(coalesce(paid, b)) - epoch_us(a)) / 86400000000) AS INT) AS days, paid IS NOT NULL AS up FROM u WHERE level = 'free'),
e AS (SELECT days, count(*) FILTER (up) AS upgraded, (SELECT count(*) FROM d AS o WHERE o.days >= d.days) AS at_risk FROM d GROUP BY days)
SELECT days, at_risk, upgraded, (SELECT product(1 - o.upgraded / o.at_risk) FROM e AS o WHERE o.days <= e.days) AS free_share
FROM e WHERE upgraded > 0
"""
