"""Runnable jobs: each takes a SparkSession and the folder holding the landed
datasets (`listen_events`, `song_catalog`, `log_lines`, `song_files` as
Parquet) and returns a DataFrame.  Jobs that store tables create a fresh
catalog database below the session's warehouse folder, so reruns never touch
earlier output.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.ml import churn, recommend, segments
from tunestar.operators import graph
from tunestar.operators import star as S
from tunestar.operators.constraints import enforce_not_null
from tunestar.plans import activity, approx, audits, catalogue, charts, engagement, log_keys, logfiles, reports, sharing, songplays
from tunestar.schema import (
    DM_ARTISTS,
    DM_SONGS,
    DM_TIME,
    DM_USERS,
    FT_SONGPLAYS,
    PLAYER_LOG_PATHS,
    STAGING_EVENTS,
    STAGING_SONGS,
    SPECS,
    STAR_TABLES,
)
from tunestar.session import ensure_checkpoint_dir, materialize, new_database_name, new_workspace
from tunestar.sources import json_load as J
from tunestar.sources import tables as T
from tunestar.warehouse import Warehouse, erasure, etl, keyed, layout, merge, track_ids
from tunestar.streaming import log_streams as streams
from tunestar.warehouse.incremental import IncrementalLogLoader
from tunestar.warehouse.publish import SCHEMAS
from tunestar.warehouse.versions import VersionedTables


def _staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.listen_events(spark, data_dir), T.song_catalog(spark, data_dir)


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    events, songs = _staging(spark, data_dir)
    return S.build_star(events, songs)


def _fresh_warehouse(spark: SparkSession, name: str, buckets: int | None = None) -> Warehouse:
    return Warehouse(spark, new_database_name(name), buckets=buckets)


def _bucket_count(spark: SparkSession) -> int:
    """Buckets for the co-located fact and artist tables: one per shuffle
    partition, so a bucketed join runs with the session's usual parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# --- star builders -----------------------------------------------------------


def _build_and_store(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    wh = _fresh_warehouse(spark, "build")
    wh.create_tables([SPECS[name]])
    wh.insert(rows, name)
    return wh.table(name)


def build_dm_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user attribute combinations seen on plays, stored as dm_users."""
    events, _ = _staging(spark, data_dir)
    return _build_and_store(spark, DM_USERS.name, S.build_dm_users(events))


def build_dm_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue song rows with a song id, stored as dm_songs."""
    _, songs = _staging(spark, data_dir)
    return _build_and_store(spark, DM_SONGS.name, S.build_dm_songs(songs))


def build_dm_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue artist rows with an artist id, stored as dm_artists."""
    _, songs = _staging(spark, data_dir)
    return _build_and_store(spark, DM_ARTISTS.name, S.build_dm_artists(songs))


def build_dm_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct play timestamps with calendar parts, stored as dm_time."""
    events, _ = _staging(spark, data_dir)
    return _build_and_store(spark, DM_TIME.name, S.build_dm_time(events))


def build_ft_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched to the catalogue, de-duplicated, with unique ids, stored."""
    events, songs = _staging(spark, data_dir)
    wh = _fresh_warehouse(spark, "build")
    wh.create_tables([FT_SONGPLAYS])
    wh.insert(S.songplay_rows(events, songs), FT_SONGPLAYS.name, id_start=0)
    return wh.table(FT_SONGPLAYS.name)


# --- reports -----------------------------------------------------------------


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-played song ids, named through the song and artist dimensions after the cut, as report lines."""
    star = _star(spark, data_dir)
    return reports.top_songs(star["ft_songplays"], star["dm_songs"], star["dm_artists"])


def top_artists_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-artists report as written: ten (artist, song) pairs by greatest song id, named and de-duplicated."""
    star = _star(spark, data_dir)
    return reports.top_artists_as_written(star["ft_songplays"], star["dm_songs"], star["dm_artists"])


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the most songplays, each under its smallest name, as report lines."""
    star = _star(spark, data_dir)
    return reports.top_artists(star["ft_songplays"], star["dm_artists"])


def paid_free_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid dm_users rows and their truncated ratio, as report text."""
    events, _ = _staging(spark, data_dir)
    return reports.paid_free_ratio(S.build_dm_users(events))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """dm_time rows per weekday (Sunday = 0): the candidates of the peak-day report."""
    events, _ = _staging(spark, data_dir)
    return reports.weekday_activity(S.build_dm_time(events))


def peak_usage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the most dm_time rows, labelled like the peak-day report."""
    events, _ = _staging(spark, data_dir)
    return reports.peak_usage_day(S.build_dm_time(events))


# --- audits ------------------------------------------------------------------


def _seven_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    events, songs = _staging(spark, data_dir)
    tables = {STAGING_EVENTS.name: events, STAGING_SONGS.name: songs}
    tables.update(S.build_star(events, songs))
    return tables


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of the seven warehouse tables (staging taken as landed, star built from it)."""
    return audits.table_counts(_seven_tables(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required star column, the rows an insert would write with a NULL there."""
    events, songs = _staging(spark, data_dir)
    return audits.not_null_violations(audits.star_candidates(events, songs))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys that occur on several rows, since declared keys are not enforced."""
    return audits.duplicate_dimension_keys(_star(spark, data_dir))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate fact ids and fact keys missing from their dimensions."""
    star = _star(spark, data_dir)
    # The fact is read by five checks; build it once.
    star["ft_songplays"] = materialize(star["ft_songplays"])
    return audits.star_integrity(star)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse table and column with its type, row count and NULL count."""
    tables = _seven_tables(spark, data_dir)
    order = [STAGING_EVENTS, STAGING_SONGS, FT_SONGPLAYS, DM_USERS, DM_SONGS, DM_ARTISTS, DM_TIME]
    return audits.profile_tables({t.name: tables[t.name] for t in order})


# --- raw JSON loads ----------------------------------------------------------


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines -> stored staging_events; rejected lines quarantined."""
    wh = _fresh_warehouse(spark, "load")
    wh.create_tables([STAGING_EVENTS])
    etl.load_staging_events(wh, T.log_lines(spark, data_dir), new_workspace(spark, "quarantine"))
    return wh.table(STAGING_EVENTS.name)


def load_events_by_paths(spark: SparkSession, data_dir: str, paths: Sequence[str] = PLAYER_LOG_PATHS, strict: bool = False) -> DataFrame:
    """The newer player's nested log lines -> stored staging_events, by one JSON path per column."""
    wh = _fresh_warehouse(spark, "load")
    wh.create_tables([STAGING_EVENTS])
    lines = T.read_dataset(spark, data_dir, "nested_log_lines")
    etl.load_staging_events(wh, lines, new_workspace(spark, "quarantine"), strict, paths)
    return wh.table(STAGING_EVENTS.name)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files -> stored staging_songs; rejected files quarantined."""
    wh = _fresh_warehouse(spark, "load")
    wh.create_tables([STAGING_SONGS])
    etl.load_staging_songs(wh, T.song_files(spark, data_dir), new_workspace(spark, "quarantine"))
    return wh.table(STAGING_SONGS.name)


def event_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines the staging load rejects, with path, line number, text and the first problem."""
    return J.event_load_errors(T.log_lines(spark, data_dir))


def song_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files the staging load rejects, with path, body and the first problem."""
    return J.song_load_errors(T.song_files(spark, data_dir))


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log file: lines, blanks, rejects, accepted rows, time range and late rows."""
    return logfiles.log_file_inventory(T.log_lines(spark, data_dir))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines delivered more than once, within or across files."""
    return logfiles.duplicate_log_lines(T.log_lines(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log lines filed under another day than their own timestamp's."""
    return logfiles.late_log_lines(T.log_lines(spark, data_dir))


def log_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key and value type in both players' raw logs, with the days it was seen."""
    sources = {"log_lines": T.log_lines(spark, data_dir), "nested_log_lines": T.read_dataset(spark, data_dir, "nested_log_lines")}
    found = [log_keys.log_key_inventory(lines).select(F.lit(name).alias("source"), "*") for name, lines in sources.items()]
    return found[0].union(found[1])


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log file by file into staging; a rerun finds nothing new."""
    loader = IncrementalLogLoader(spark, new_workspace(spark, "incremental-log-load"))
    lines = T.log_lines(spark, data_dir)
    loader.run(lines)
    loader.run(lines)
    return loader.loaded_files()


# --- the warehouse job -------------------------------------------------------


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load raw JSON into staging, build the star, report row counts."""
    wh = _fresh_warehouse(spark, "etl")
    quarantine = new_workspace(spark, "quarantine")
    return etl.run_etl(wh, T.log_lines(spark, data_dir), T.song_files(spark, data_dir), quarantine)


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse job twice without a reset: every table doubles."""
    wh = _fresh_warehouse(spark, "etl")
    lines, files = T.log_lines(spark, data_dir), T.song_files(spark, data_dir)
    etl.run_etl(wh, lines, files, new_workspace(spark, "quarantine"))
    return etl.run_etl(wh, lines, files, new_workspace(spark, "quarantine"), reset=False)


def _stored_star(spark: SparkSession, data_dir: str) -> Warehouse:
    """Staging taken row for row from the typed datasets, star built and stored."""
    wh = _fresh_warehouse(spark, "star")
    wh.reset()
    events, songs = _staging(spark, data_dir)
    wh.insert(events, STAGING_EVENTS.name)
    wh.insert(songs, STAGING_SONGS.name)
    etl.insert_star(wh)
    return wh


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled erased from a stored warehouse; each table's rows before and after."""
    tables = VersionedTables(spark, new_workspace(spark, "warehouse"), SCHEMAS)
    change = tables.change()
    events, songs = _staging(spark, data_dir)
    change.append(STAGING_EVENTS.name, events)
    change.append(STAGING_SONGS.name, songs)
    for name, rows in S.build_star(events, songs).items():
        change.append(name, rows)
    change.commit()
    return erasure.erase_cancelled_users(tables)


def build_keyed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """A star with one row per declared key; rows kept, merged and set aside per table."""
    events, songs = _staging(spark, data_dir)
    return keyed.build_keyed_star(_fresh_warehouse(spark, "keyed"), events, songs, new_workspace(spark, "quarantine"))


def backfill_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listening log written with track ids learned from the newer player's log; one row per played text."""
    known = materialize(track_ids.learn_track_ids(track_ids.player_events(T.read_dataset(spark, data_dir, "nested_log_lines"))))
    return track_ids.backfill_track_ids(_events(spark, data_dir), known, new_workspace(spark, "events-with-track-ids"))


def build_songplays_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplay fact of the newer player's log, matched by track id, stored."""
    events = track_ids.player_events(T.read_dataset(spark, data_dir, "nested_log_lines"), full_texts=False)
    wh = _fresh_warehouse(spark, "build")
    wh.create_tables([FT_SONGPLAYS])
    wh.insert(track_ids.songplays_by_track(events, T.song_files(spark, data_dir)), FT_SONGPLAYS.name, id_start=0)
    return wh.table(FT_SONGPLAYS.name)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports, in order, over the stored warehouse."""
    return etl.run_reports(_stored_star(spark, data_dir))


ADHOC_EXAMPLE_SQL = """
SELECT t.year, t.month, f.level, count(*) AS plays, count(DISTINCT f.user_id) AS users
FROM ft_songplays f JOIN dm_time t ON f.start_time = t.start_time
GROUP BY t.year, t.month, f.level
"""


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = ADHOC_EXAMPLE_SQL, args: dict | None = None) -> DataFrame:
    """Any user-written Spark SQL over the stored warehouse tables."""
    return etl.adhoc_sql(spark, _stored_star(spark, data_dir), text, args)


# --- listening activity ------------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.listen_events(spark, data_dir)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and listening users per calendar day."""
    return activity.daily_active_users(_events(spark, data_dir))


def hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per hour of day over the whole log."""
    return activity.hourly_plays(_events(spark, data_dir))


def weekday_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per weekday, counted over actual plays."""
    return activity.weekday_plays(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged-in session: events, plays, distinct songs, start, end and duration."""
    return activity.session_summary(_events(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions derived from play times alone (a gap over 30 minutes starts one)."""
    return activity.sessionize_by_gap(_events(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-played (song, artist) texts of each day."""
    return activity.top_songs_per_day(_events(spark, data_dir))


def top_artist_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played artist text of each listener location."""
    return activity.top_artist_per_location(_events(spark, data_dir))


def level_plays_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and listeners per subscription level."""
    return activity.level_plays_daily(_events(spark, data_dir))


def user_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: plays, total listening seconds, first and last play."""
    return activity.user_listening_time(_events(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct users and anonymous records per page type."""
    return activity.page_counts(_events(spark, data_dir))


def new_listeners_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose first-ever play falls on each day."""
    return activity.new_listeners_daily(_events(spark, data_dir))


def subscription_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily submitted upgrades and downgrades and the users who made them."""
    return activity.subscription_changes_daily(_events(spark, data_dir))


def heavy_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users with the most plays and their share of all plays."""
    return activity.heavy_listeners(_events(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, song, artist) combinations played more than once, with first and last play."""
    return activity.repeat_listens(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention: users of each first-play week active in each later week."""
    return activity.retention_cohorts(_events(spark, data_dir))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of log records that ended in a not-found error."""
    return activity.error_rate_daily(_events(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song directly follows another within a session."""
    return activity.song_transitions(_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled: when, their level then, and their plays before."""
    return activity.churned_users(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level validity intervals per user, written as a table and read back."""
    path = f"{new_workspace(spark, 'user-level-history')}/history"
    activity.user_level_history(_events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- catalogue and songplay analytics ----------------------------------------


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids carrying several names in the catalogue."""
    return catalogue.artist_name_variants(T.song_catalog(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by several artists, which make title-only joins wrong."""
    return catalogue.title_collisions(T.song_catalog(spark, data_dir))


def catalogue_song_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids on several catalogue rows: repeats and conflicting variants."""
    return catalogue.catalogue_song_conflicts(T.song_catalog(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) texts that match no catalogue row and never reach the fact."""
    events, songs = _staging(spark, data_dir)
    return catalogue.unmatched_plays(events, songs)


def play_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of plays that match a catalogue song."""
    events, songs = _staging(spark, data_dir)
    return catalogue.play_match_rate_daily(events, songs)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplays and songs per release decade of the song played."""
    star = _star(spark, data_dir)
    return songplays.plays_by_release_decade(star["ft_songplays"], star["dm_songs"])


def song_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song in the fact with its plays and dense popularity rank."""
    return songplays.song_popularity_rank(_star(spark, data_dir)["ft_songplays"])


def artist_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: songplays, listeners and share of all songplays."""
    # The fact is read twice (per artist and in total); build it once.
    return songplays.artist_play_share(materialize(_star(spark, data_dir)["ft_songplays"]))


def artist_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist pairs with at least three common listeners."""
    return songplays.artist_cooccurrence(_star(spark, data_dir)["ft_songplays"])


# --- approximate and sampled answers -----------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day from HLL sketches (mergeable, a few KB per day)."""
    return approx.approx_daily_active_users(_events(spark, data_dir))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners per song in the fact from HLL sketches."""
    return approx.approx_listeners_per_song(_star(spark, data_dir)["ft_songplays"])


def approx_plays_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of plays per user."""
    return approx.approx_plays_per_user_quantiles(_events(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song, artist) texts with at least 0.2% of all plays, found with bounded memory."""
    return approx.approx_heavy_hitter_songs(_events(spark, data_dir))


def sample_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stratified, seeded sample of plays: 1% of free and 5% of paid plays."""
    return approx.sample_plays_by_level(_events(spark, data_dir))


# --- layouts and merges ------------------------------------------------------


def write_songplays_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The fact stored bucketed and sorted by artist_id, read back."""
    events, songs = _staging(spark, data_dir)
    db = new_database_name("layout")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    table = f"`{db}`.`ft_songplays`"
    fact = enforce_not_null(S.songplay_rows(events, songs), FT_SONGPLAYS.required_columns, "ft_songplays")
    layout.write_bucketed(fact, table, "artist_id", buckets or _bucket_count(spark), id_column="songplay_id")
    return spark.table(table)


def write_time_sorted(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """dm_time stored in disjoint, sorted start_time ranges, read back."""
    path = f"{new_workspace(spark, 'time-sorted')}/dm_time"
    layout.write_range_sorted(S.build_dm_time(_events(spark, data_dir)), path, "start_time", partitions or _bucket_count(spark))
    return spark.read.parquet(path)


def write_songplays_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact exported as year=/month= Parquet folders; rows per folder."""
    events, songs = _staging(spark, data_dir)
    path = f"{new_workspace(spark, 'songplays-by-month')}/ft_songplays"
    fact = enforce_not_null(S.songplay_rows(events, songs), FT_SONGPLAYS.required_columns, "ft_songplays")
    layout.write_by_year_month(fact, path, "start_time", id_column="songplay_id", files_per_month=_bucket_count(spark))
    return layout.folder_counts(spark, path)


def incremental_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the star as a batch, then merge the same batch again
    (a re-delivery); the second merge adds nothing.  Rows per star table."""
    events, songs = _staging(spark, data_dir)
    wh = _fresh_warehouse(spark, "merge")
    merge.merge_star_batch(wh, events, songs)
    merge.merge_star_batch(wh, events, songs)
    return audits.table_counts({t.name: wh.table(t.name) for t in STAR_TABLES}).select("table_name", "n_rows")


def upsert_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest attributes per user, merged into a stored users table."""
    table = merge.LatestUsersTable(spark, f"{new_workspace(spark, 'users-latest')}/users")
    table.merge(_events(spark, data_dir))
    return table.read()


# --- streaming -----------------------------------------------------------------
# Each job reads a landed dataset, a file or a folder of part files, as a stream,
# runs until the available input is consumed, and returns the sink.


def _stream_source(data_dir: str, name: str) -> str:
    """The dataset as a pattern: a stream takes a pattern for a single file and
    for a folder alike."""
    return f"{data_dir}/{name}.parque[t]"


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_workspace(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log ingested as a stream into staging, rejects quarantined, restart-safe."""
    root = new_workspace(spark, "stream-log-ingest")
    lines = streams.line_stream(spark, _stream_source(data_dir, "log_lines"))
    streams.ingest_log_stream(lines, f"{root}/staging", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return streams.read_batches(spark, f"{root}/staging", streams.EVENT_SCHEMA)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows streamed into staging with re-deliveries dropped within the lateness."""
    out, checkpoint = _stream_dirs(spark, "stream-dedup")
    events = streams.event_stream(spark, _stream_source(data_dir, "listen_events"))
    streams.dedup_event_stream(events, out, checkpoint).awaitTermination()
    return spark.read.schema(streams.EVENT_SCHEMA).parquet(out)


def stream_plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per hourly event-time window, windows emitted once final."""
    out, checkpoint = _stream_dirs(spark, "stream-hourly")
    events = streams.event_stream(spark, _stream_source(data_dir, "listen_events"))
    streams.plays_per_hour_stream(events, out, checkpoint).awaitTermination()
    return streams.plays_per_hour_result(spark, out, _events(spark, data_dir))


def stream_song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running plays per (song, artist), updated as rows stream in."""
    out, checkpoint = _stream_dirs(spark, "stream-song-counts")
    events = streams.event_stream(spark, _stream_source(data_dir, "listen_events"))
    streams.song_play_counts_stream(events, out, checkpoint).awaitTermination()
    return streams.song_play_counts(spark, out)


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute-gap listening sessions per user over the streamed log."""
    out, checkpoint = _stream_dirs(spark, "stream-sessions")
    events = streams.event_stream(spark, _stream_source(data_dir, "listen_events"))
    streams.session_windows_stream(events, out, checkpoint).awaitTermination()
    return streams.session_windows_result(spark, out, _events(spark, data_dir))


def stream_user_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest attributes upserted batch by batch from the stream."""
    out, checkpoint = _stream_dirs(spark, "stream-users")
    events = streams.event_stream(spark, _stream_source(data_dir, "listen_events"))
    streams.user_latest_level_stream(events, out, checkpoint).awaitTermination()
    return merge.LatestUsersTable(spark, out).read()


# --- models and graph ranking ------------------------------------------------------


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores per user from a model trained on training users and saved."""
    model_path = f"{new_workspace(spark, 'churn-model')}/model"
    return churn.churn_scores(_events(spark, data_dir), model_path)


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed catalogue songs per user from implicit ALS on play counts."""
    ensure_checkpoint_dir(spark)
    return recommend.recommend_songs(_star(spark, data_dir)["ft_songplays"])


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments per user by k-means over their profiles."""
    return segments.user_segments(_events(spark, data_dir))


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists over direct listening transitions."""
    nodes, edges = activity.artist_transition_graph(_events(spark, data_dir))
    return graph.pagerank(nodes, edges).select(F.col("node").alias("artist"), "rank")


# --- further listening analytics -------------------------------------------------


def artist_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted direct moves between different artists within sessions."""
    return activity.artist_transitions(_events(spark, data_dir))


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: gap-derived sessions, plays per session, mean and longest session length."""
    return activity.user_session_stats(_events(spark, data_dir))


# --- adverts, discovery and subscriptions ----------------------------------------


def advert_load_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts heard per hour of listening at each subscription level."""
    return engagement.advert_load_by_level(_events(spark, data_dir))


def discovery_rate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's plays that are a listener's first play of the artist."""
    return engagement.discovery_rate_weekly(_events(spark, data_dir))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by month, level, gender and location with all subtotals, stored for dashboards."""
    path = new_workspace(spark, "listening-cube")
    engagement.listening_cube(_events(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def pseudonymise_log(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """A copy of the log for outside analysts, without accounts, names or rare places.  Without
    a `secret` of your own a random one is used, and the copy cannot be linked with others."""
    path = new_workspace(spark, "pseudonymous-log")
    sharing.pseudonymise_log(_events(spark, data_dir), secret or secrets.token_hex(32)).write.parquet(path)
    return spark.read.parquet(path)


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that stream in several sessions at once, and for how long."""
    return engagement.shared_accounts(_events(spark, data_dir))


def time_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of free listeners still free after so many days, as a survival estimate."""
    return engagement.time_to_upgrade(_events(spark, data_dir))


# --- charts, skips and load ---------------------------------------------------------


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten song chart of every week, with previous place, weeks on the chart and best place."""
    return charts.weekly_song_chart(_events(spark, data_dir))


def skip_rate_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each song's plays that another play of the session follows within 30 seconds."""
    return charts.skip_rate_by_song(_events(spark, data_dir))


def artist_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each artist's listeners who return to the artist in a later week."""
    return charts.artist_retention(_events(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of session length and plays per subscription level."""
    return charts.session_length_distribution(_events(spark, data_dir))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's greatest number of sessions streaming at once, and when."""
    return charts.peak_concurrent_streams(_events(spark, data_dir))
