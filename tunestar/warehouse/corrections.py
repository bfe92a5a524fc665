"""A warehouse that stays right when corrected log files are delivered again.

Each delivery of a file replaces what earlier ones brought.  The star tables follow
without a rebuild: for every row of the users, time and songplay tables the number
of staging lines that support it is kept, as one entry per delivery and row.  The
lines that a delivery really changes, those left when old and new lines cancel out,
change these numbers; a row appears when its number rises from zero and goes when it
falls back.  Rows that other lines still support are not touched, so songplays keep
their ids.

Each delivery is one change of `VersionedTables`: readers see all of it or nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.time import calendar_parts
from tunestar.operators import star as S
from tunestar.operators.keys import with_ordered_id
from tunestar.plans import audits
from tunestar.schema import DM_USERS, FT_SONGPLAYS, SPECS
from tunestar.session import materialize
from tunestar.sources import json_load as J
from tunestar.warehouse.publish import SCHEMAS, first_new_id, write_star_table
from tunestar.warehouse.versions import Change, VersionedTables

# What tells the supported rows of each table apart.
SUPPORTED = {"dm_users": DM_USERS.column_names, "dm_time": ["start_time"], "ft_songplays": S.FACT_COLUMNS}
PLAY_COLUMNS = ["userId", "firstName", "lastName", "gender", "level", "ts", "song", "artist", "sessionId", "location", "userAgent"]
REJECTED = "rejected_lines"
COMPACT_AFTER = 32  # deliveries whose support entries are kept apart


def _support_table(name: str) -> str:
    return f"{name}_support"


def _support_schema(name: str) -> str:
    return ", ".join(f"`{c}` {SPECS[name].column(c).data_type}" for c in SUPPORTED[name]) + ", lines long"


def _period(rows: DataFrame, column: str) -> Column:
    """The time that `rows` span, as a condition that a scan can use."""
    first, last = rows.agg(F.min(column), F.max(column)).first()
    if first is None:
        return F.lit(True)
    return F.col(column).between(*(F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (first, last)))


class CorrectableWarehouse:
    """The seven warehouse tables below `root`, kept up to date file by file.

    Load the catalogue first; `deliver` takes log lines (path, line_no, line) with all
    lines of every path that occurs.  Delivering a file without good lines withdraws it.
    """

    def __init__(self, spark: SparkSession, root: str):
        schemas = dict(SCHEMAS)
        schemas["staging_events"] += ", path string"
        schemas[REJECTED] = "path string, line_no long, line string, reason string"
        schemas |= {_support_table(name): _support_schema(name) for name in SUPPORTED}
        self.tables = VersionedTables(spark, root, schemas)

    def load_catalogue(self, song_files: DataFrame, quarantine: str) -> None:
        """Fill staging_songs and the tables built from it; before any delivery.
        Rejected files go to the new folder `quarantine`."""
        change = self.tables.change()
        if change.files("staging_events"):
            raise RuntimeError("the catalogue must be loaded before the log")
        parsed = materialize(J.classify_song_files(song_files))
        J.rejected_rows(parsed, ["path", "body"]).write.parquet(quarantine)
        change.replace("staging_songs", J.accepted_rows(parsed, SPECS["staging_songs"]))
        songs = change.read("staging_songs")
        write_star_table(change, "dm_songs", S.build_dm_songs(songs))
        write_star_table(change, "dm_artists", S.build_dm_artists(songs))
        change.commit("catalogue")

    def deliver(self, lines: DataFrame) -> None:
        """Replace these files' rows in staging and bring the star up to date."""
        change = self.tables.change()
        # Accepted lines are parsed straight into files of the staging table.  Blank ones
        # are kept beside them, so that `lines` is read once and still gives all paths.
        folder = f"{self.tables.root}/staging_events/{uuid.uuid4().hex}"
        parsed = J.parsed_once(J.classify_log_lines(lines), ["line_no", "line"], folder, blanks=True)
        accepted = parsed.where(F.col("_status") == J.ACCEPTED)
        stored = materialize(parsed.select("path", "_status", F.col("_metadata.file_path").alias("file")).distinct())
        paths = stored.select("path").distinct()
        first, last = paths.agg(F.min("path"), F.max("path")).first()
        among = F.col("path").between(first, last)
        replaced = self.tables.read_files("staging_events", change.remove("staging_events", paths, ["path"], among))
        changed = self._changed_plays(replaced.join(paths, "path", "left_semi"), accepted.select(*replaced.columns))
        change.adopt("staging_events", [r.file for r in stored.where(F.col("_status") == J.ACCEPTED).select("file").distinct().collect()])
        change.remove(REJECTED, paths, ["path"], among)
        change.append(REJECTED, J.rejected_rows(parsed, ["path", "line_no", "line"]))

        plays = changed.select("*", F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))
        self._follow(change, "dm_users", plays)
        self._follow(change, "dm_time", changed.where("ts is not null").withColumnRenamed("ts", "start_time"))
        matched = S.join_plays_to_catalogue(changed.withColumn("page", F.lit("NextSong")), change.read("staging_songs"))
        self._follow(
            change,
            "ft_songplays",
            matched.select(
                F.col("p.ts").alias("start_time"),
                F.col("p.userId").alias("user_id"),
                "p.level",
                "c.song_id",
                "c.artist_id",
                F.col("p.sessionId").alias("session_id"),
                "p.location",
                F.col("p.userAgent").alias("user_agent"),
                "p.lines",
            ),
        )
        change.commit("delivery")

    @staticmethod
    def _changed_plays(old: DataFrame, new: DataFrame) -> DataFrame:
        """Plays with the number of lines gained or lost; unchanged ones cancel out."""
        both = S.plays(new).withColumn("lines", F.lit(1)).unionByName(S.plays(old).withColumn("lines", F.lit(-1)))
        return materialize(both.groupBy(*PLAY_COLUMNS).agg(F.sum("lines").alias("lines")).where("lines <> 0"))

    def _follow(self, change: Change, name: str, plays: DataFrame) -> None:
        """Change one star table where the lines behind its rows have changed."""
        columns, support = SUPPORTED[name], _support_table(name)
        delta = materialize(plays.groupBy(*columns).agg(F.sum("lines").alias("lines")).where("lines <> 0"))
        among = _period(delta, "start_time") if "start_time" in columns else F.lit(True)
        held = change.read(support)
        both = delta.withColumn("held", F.lit(0)).union(held.where(among).select(*columns, F.lit(0), "lines"))
        total = both.groupBy(*columns).agg(F.sum("lines").alias("change"), F.sum("held").alias("held")).where("change <> 0")
        turned = materialize(total.where((F.col("held") == 0) != (F.col("held") + F.col("change") == 0)))
        gone = turned.where("held > 0")
        if not gone.isEmpty():
            change.remove(name, gone, columns, among)
        fresh = turned.where("held = 0").select(*columns)
        if name == "dm_time":
            fresh = fresh.select("start_time", *calendar_parts(F.col("start_time")))
        if name == FT_SONGPLAYS.name:
            fresh = with_ordered_id(fresh, "songplay_id", first_new_id(change))
        write_star_table(change, name, fresh, append=True)
        change.append(support, delta)
        if change.base.number % COMPACT_AFTER == COMPACT_AFTER - 1:
            summed = change.read(support).groupBy(*columns).agg(F.sum("lines").alias("lines")).where("lines <> 0")
            change.replace(support, summed)

    def read(self, name: str) -> DataFrame:
        """A warehouse table, or `rejected_lines`, as of the last delivery."""
        rows = self.tables.version().read(name)
        return rows.drop("path") if name == "staging_events" else rows

    def row_counts(self) -> DataFrame:
        """Labelled row counts of the seven tables."""
        seen = self.tables.version()
        return audits.table_counts({name: seen.read(name) for name in SCHEMAS})
