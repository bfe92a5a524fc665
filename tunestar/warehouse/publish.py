"""Reloads of the whole warehouse that readers see all at once or not at all.

A load builds all seven tables afresh beside the old ones and then replaces them in
one commit.  If it fails, for instance because a required column is NULL, or stops
midway, the old tables stay as they are.  Songplays that were in the replaced tables
keep their ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import star as S
from tunestar.operators.constraints import enforce_not_null
from tunestar.operators.keys import with_ordered_id
from tunestar.plans import audits
from tunestar.schema import ALL_TABLES, SPECS
from tunestar.session import materialize, new_workspace
from tunestar.sources import json_load as J
from tunestar.warehouse.versions import Change, VersionedTables

SCHEMAS = {spec.name: spec.ddl_columns() for spec in ALL_TABLES}


@dataclass(frozen=True)
class LoadResult:
    published: bool
    version: int  # what readers see after the load; -1 while there is nothing
    reason: str | None = None  # why it failed


def write_star_table(change: Change, name: str, rows: DataFrame, append: bool = False) -> None:
    """Store star rows in a change; a NULL in a required column fails it."""
    checked = enforce_not_null(rows, SPECS[name].required_columns, name)
    (change.append if append else change.replace)(name, checked)


def first_new_id(change: Change) -> int:
    """Each version has its own range of songplay ids, so an id is never used again."""
    return (change.base.number + 1) << 40


def with_kept_ids(rows: DataFrame, stored: DataFrame, start: int) -> DataFrame:
    """Fact rows with the id of the equal stored row, or else a new one from `start` on."""
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in S.FACT_COLUMNS]
    matched = materialize(rows.alias("n").join(stored.alias("o"), same, "left").select("o.songplay_id", *[f"n.{c}" for c in S.FACT_COLUMNS]))
    fresh = matched.where("songplay_id is null").drop("songplay_id")
    return matched.where("songplay_id is not null").union(with_ordered_id(fresh, "songplay_id", start))


def write_star(change: Change) -> None:
    """Build the five star tables from the staging tables of a change."""
    events, songs = change.read("staging_events"), change.read("staging_songs")
    write_star_table(change, "dm_users", S.build_dm_users(events))
    write_star_table(change, "dm_songs", S.build_dm_songs(songs))
    write_star_table(change, "dm_artists", S.build_dm_artists(songs))
    write_star_table(change, "dm_time", S.build_dm_time(events))
    write_star_table(change, "ft_songplays", with_kept_ids(S.songplay_rows(events, songs), change.base.read("ft_songplays"), first_new_id(change)))


class PublishedWarehouse:
    """The seven tables below `root`, replaced together by each successful load."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = VersionedTables(spark, root, SCHEMAS)

    def load(self, log_lines: DataFrame, song_files: DataFrame, quarantine: str) -> LoadResult:
        """Build everything from these records.  Rejected ones go to new folders
        `events` and `songs` below `quarantine`, also where the load fails later."""
        change = self.tables.change()
        try:
            for name, classified, columns, folder in (
                ("staging_events", J.classify_log_lines(log_lines), ["path", "line_no", "line"], "events"),
                ("staging_songs", J.classify_song_files(song_files), ["path", "body"], "songs"),
            ):
                parsed = J.parsed_once(classified, columns, new_workspace(self.tables.spark, f"parsed-{name}"))
                J.rejected_rows(parsed, columns).write.parquet(f"{quarantine}/{folder}")
                change.replace(name, J.accepted_rows(parsed, SPECS[name]))
            write_star(change)
            return LoadResult(True, change.commit())
        except (PySparkException, Py4JJavaError) as error:
            return LoadResult(False, change.base.number, str(error))

    def row_counts(self, version: int | None = None) -> DataFrame:
        """Labelled row counts of all tables as readers see them."""
        seen = self.tables.version(version)
        return audits.table_counts({name: seen.read(name) for name in SCHEMAS})
