"""Catalogue quality and catalogue coverage of the log.

The catalogue's keys are not unique and its join text is shared by several
artists; these checks measure that, and how much of the log the exact
(title, artist name) match reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.similar_text import compared, similar_texts
from tunestar.operators.star import is_play
from tunestar.session import materialize


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def artist_name_variants(songs: DataFrame) -> DataFrame:
    pairs = songs.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select(
        "artist_id", "artist_name"
    ).distinct()
    return (
        pairs.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("n_names"), F.sort_array(F.collect_list("artist_name")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def title_collisions(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    return (
        rows.groupBy("title")
        .agg(F.count_distinct("artist_name").alias("n_artists"), F.count_distinct("song_id").alias("n_songs"))
        .where(F.col("n_artists") >= 2)
    )


def catalogue_song_conflicts(songs: DataFrame) -> DataFrame:
    variants = songs.where(F.col("song_id").isNotNull()).groupBy(*songs.columns).agg(_count("_n"))
    return (
        variants.groupBy("song_id")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), _count("n_variants"))
        .where(F.col("n_rows") > 1)
    )


def catalogue_keys(songs: DataFrame) -> DataFrame:
    """Distinct (title, artist_name) join text of the catalogue."""
    return songs.select("title", "artist_name").distinct()


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = events.where(is_play())
    keys = catalogue_keys(songs)
    missing = plays.join(
        keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]), "left_anti"
    )
    per_user = missing.groupBy("song", "artist", "userId").agg(_count("_n"))
    return per_user.groupBy("song", "artist").agg(F.sum("_n").cast("bigint").alias("n_plays"), _count("n_users"))


def match_misspelt_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """song, artist, n_plays, song_id, distance: unmatched play texts with the catalogue
    song that they most likely mean.

    Case and spacing don't count, and a tenth of the characters of each text may
    differ.  The song with the least distance wins, then the smallest song_id.
    Artists are matched first, so that songs are only compared within an artist.
    """
    plays = unmatched_plays(events, songs).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    plays = materialize(plays.select("song", "artist", "n_plays", compared(F.col("song")).alias("_song"), compared(F.col("artist")).alias("_artist")))
    known = songs.where(F.col("song_id").isNotNull()).select(compared(F.col("title")).alias("_title"), compared(F.col("artist_name")).alias("_name"), "song_id")
    known = known.groupBy("_title", "_name").agg(F.min("song_id").alias("song_id"))
    artists = similar_texts(plays.select("_artist").distinct(), known.select("_name").distinct(), "_artist", "_name")
    artists = materialize(artists.withColumnRenamed("distance", "_off"))
    named = plays.join(artists, "_artist")
    titles = known.join(artists.select("_name").distinct(), "_name", "left_semi").select("_name", "_title")
    meant = similar_texts(named.select("_name", "_song").distinct(), titles, "_song", "_title", by=["_name"])
    best = F.min(F.struct((F.col("distance") + F.col("_off")).alias("distance"), "song_id")).alias("_best")
    found = named.join(meant, ["_name", "_song"]).join(known, ["_name", "_title"])
    return found.groupBy("song", "artist", "n_plays").agg(best).select("song", "artist", "n_plays", "_best.song_id", "_best.distance")


def play_match_rate_daily(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = events.where(is_play() & F.col("ts").isNotNull())
    keys = catalogue_keys(songs).withColumn("_match", F.lit(1))
    marked = plays.join(keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]), "left")
    return (
        marked.groupBy(F.to_date("ts").alias("play_date"))
        .agg(_count("plays"), F.count("_match").alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, count(*) AS n_names, list_sort(list(artist_name)) AS names
FROM (SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
GROUP BY artist_id HAVING count(*) >= 2
"""

TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT artist_name) AS n_artists, count(DISTINCT song_id) AS n_songs
FROM song_catalog WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL
GROUP BY title HAVING count(DISTINCT artist_name) >= 2
"""

CATALOGUE_SONG_CONFLICTS_SQL = """
SELECT song_id, sum(n) AS n_rows, count(*) AS n_variants
FROM (SELECT *, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL GROUP BY ALL)
GROUP BY song_id HAVING sum(n) > 1
"""

UNMATCHED_PLAYS_SQL = """
SELECT song, artist, count(*) AS n_plays, count(DISTINCT userId) AS n_users
FROM listen_events e
WHERE userId IS NOT NULL AND page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = e.song AND c.artist_name = e.artist)
GROUP BY song, artist
"""

PLAY_MATCH_RATE_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS play_date, count(*) AS plays,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = e.song AND c.artist_name = e.artist)) AS matched,
       matched / plays AS match_rate
FROM listen_events e WHERE userId IS NOT NULL AND page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
"""
