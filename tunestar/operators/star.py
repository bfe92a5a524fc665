"""Star-schema builders: staging tables in, fact and dimension rows out.

All five builders read staging data only and are independent of each other.
Dimension keys are not unique: rows are distinct as whole rows, so a user
seen at two levels, or an artist id carried by two names, has several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.time import calendar_parts
from tunestar.operators.keys import with_surrogate_id

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def is_play() -> F.Column:
    """A play: a known user on page 'NextSong'. auth and status are ignored."""
    return F.col("userId").isNotNull() & (F.col("page") == "NextSong")


def plays(events: DataFrame) -> DataFrame:
    return events.where(is_play())


def build_dm_users(events: DataFrame) -> DataFrame:
    return (
        plays(events)
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            F.col("gender"),
            F.col("level"),
        )
        .distinct()
    )


def build_dm_songs(songs: DataFrame) -> DataFrame:
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def build_dm_artists(songs: DataFrame) -> DataFrame:
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            F.col("artist_id"),
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def build_dm_time(events: DataFrame) -> DataFrame:
    ts = F.col("start_time")
    return (
        plays(events)
        .where(F.col("ts").isNotNull())
        .select(F.col("ts").alias("start_time"))
        .distinct()
        .select(ts, *calendar_parts(ts))
    )


def catalogue_matches(songs: DataFrame) -> DataFrame:
    """The catalogue reduced to its join text and ids, exact repeats removed.

    Removing repeats before the join keeps hot songs from multiplying rows
    that the fact's DISTINCT would drop anyway.
    """
    return songs.select(
        F.col("title"), F.col("artist_name"), F.col("song_id"), F.col("artist_id")
    ).distinct()


def join_plays_to_catalogue(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays paired with every catalogue row of equal title and artist name.

    Exact text equality; NULL never matches; several matches multiply.
    """
    p = plays(events).alias("p")
    c = catalogue_matches(songs).alias("c")
    return p.join(c, (F.col("p.song") == F.col("c.title")) & (F.col("p.artist") == F.col("c.artist_name")), "inner")


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct fact rows without ids."""
    return (
        join_plays_to_catalogue(events, songs)
        .select(
            F.col("p.ts").alias("start_time"),
            F.col("p.userId").alias("user_id"),
            F.col("p.level").alias("level"),
            F.col("c.song_id").alias("song_id"),
            F.col("c.artist_id").alias("artist_id"),
            F.col("p.sessionId").alias("session_id"),
            F.col("p.location").alias("location"),
            F.col("p.userAgent").alias("user_agent"),
        )
        .distinct()
    )


def build_ft_songplays(events: DataFrame, songs: DataFrame, start_id: int = 0) -> DataFrame:
    return with_surrogate_id(songplay_rows(events, songs), "songplay_id", start_id)


def build_star(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """All five star tables, lazily, keyed by table name."""
    return {
        "ft_songplays": build_ft_songplays(events, songs),
        "dm_users": build_dm_users(events),
        "dm_songs": build_dm_songs(songs),
        "dm_artists": build_dm_artists(songs),
        "dm_time": build_dm_time(events),
    }


# The star schema stated in plain SQL (DuckDB dialect) over the staging views
# `listen_events` and `song_catalog`; the tests compare the builders with it.
STAR_SQL_CTES = """
plays AS (
    SELECT * FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong'
),
ft_songplays AS (
    SELECT DISTINCT p.ts AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
           p.sessionId AS session_id, p.location, p.userAgent AS user_agent
    FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
),
dm_users AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays
),
dm_songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
),
dm_artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL
),
dm_time AS (
    SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
           CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
           CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
    FROM (SELECT DISTINCT ts AS start_time FROM plays WHERE ts IS NOT NULL)
)
"""

DM_USERS_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM dm_users"
DM_SONGS_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM dm_songs"
DM_ARTISTS_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM dm_artists"
DM_TIME_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM dm_time"
# Ids are open, so the fact is stated without its id column.
FT_SONGPLAYS_ROWS_SQL = f"WITH {STAR_SQL_CTES} SELECT * FROM ft_songplays"
