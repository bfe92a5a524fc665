"""Stable track ids for plays of the older log, which only has texts.

The newer player's log names each play's track by id and by text.  Each (song, artist)
text takes the id that most of its plays there carry.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators import star as S
from tunestar.schema import PLAYER_LOG_PATHS, STAGING_EVENTS, ColumnSpec
from tunestar.sources import json_load as J

TRACK_ID_PATH = "$.track.id"


def player_events(lines: DataFrame, full_texts: bool = True) -> DataFrame:
    """Good lines of the newer player's log as staging_events rows with track_id.
    Texts keep their full length, so that they can be compared, or else that of the table."""
    columns = [replace(c, width=None) if full_texts else c for c in STAGING_EVENTS.columns]
    spec = replace(STAGING_EVENTS, columns=(*columns, ColumnSpec("track_id", "string")))
    classified = J.classify(lines, spec, "line", (*PLAYER_LOG_PATHS, TRACK_ID_PATH))
    return J.accepted_rows(classified, spec)


def songplays_by_track(events: DataFrame, song_files: DataFrame) -> DataFrame:
    """Distinct fact rows without ids: plays with the songs whose file bears their track id."""
    songs = J.classify_song_files(song_files).where((F.col("_status") == J.ACCEPTED) & F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    by_file = songs.select(F.regexp_extract("path", r"([^/]*)\.json$", 1).alias("track_id"), "song_id", "artist_id").distinct()
    return S.plays(events).join(by_file, "track_id").select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).distinct()


def learn_track_ids(events: DataFrame) -> DataFrame:
    """song, artist, track_id, n_track_ids from plays that have all three.

    Most plays win, then the smaller id in text order.  Plays are counted before they
    meet by text, so a hit is no more work than any other song.
    """
    evidence = events.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("track_id").isNotNull())
    votes = evidence.groupBy("song", "artist", "track_id").agg((-F.count(F.lit(1))).alias("order"))
    return votes.groupBy("song", "artist").agg(
        F.min(F.struct("order", "track_id"))["track_id"].alias("track_id"), F.count(F.lit(1)).alias("n_track_ids")
    )


def backfill_track_ids(events: DataFrame, track_ids: DataFrame, path: str) -> DataFrame:
    """Write all rows of `events` with their track_id to the new folder `path`, and
    return song, artist, n_plays, track_id and n_track_ids per text that was played.

    Texts must be equal in case, spaces and accents.  Only plays get an id; every
    other row is written with NULL.
    """
    played = (F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull()
    ids = track_ids.select(F.col("song").alias("_song"), F.col("artist").alias("_artist"), "track_id", "n_track_ids")
    same = played & (F.col("song") == F.col("_song")) & (F.col("artist") == F.col("_artist"))
    events.join(ids, same, "left").select(*events.columns, "track_id").write.parquet(path)
    plays = events.where(played).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n_plays"))
    return plays.join(track_ids, ["song", "artist"], "left").select(
        "song", "artist", "n_plays", "track_id", F.coalesce("n_track_ids", F.lit(0)).cast("long").alias("n_track_ids")
    )
