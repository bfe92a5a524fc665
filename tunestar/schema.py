"""Declarative table specifications.

One spec per warehouse table drives loading (column types and text widths),
DDL generation, NOT NULL enforcement, profiling and storage layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str  # Spark SQL simple type string, e.g. 'string', 'decimal(10,6)'
    width: int | None = None  # byte width for text columns; longer text is cut
    required: bool = False  # NOT NULL: an insert with a NULL here fails


@dataclass(frozen=True)
class TableSpec:
    name: str
    label: str  # label used by the row-count report
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()  # declared (unenforced) key
    bucket_by: str | None = None  # co-location column for bucketed storage
    sort_by: str | None = None  # storage order
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.data_type}" for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _s(name, width=256, required=False):
    return ColumnSpec(name, "string", width, required)


STAGING_EVENTS = TableSpec(
    "staging_events",
    "Staging_Events:",
    (
        _s("artist"),
        _s("auth"),
        _s("firstName"),
        _s("gender", 1),
        ColumnSpec("itemInSession", "int"),
        _s("lastName"),
        ColumnSpec("length", "double"),
        _s("level", 10),
        _s("location"),
        _s("method"),
        _s("page"),
        ColumnSpec("registration", "double"),
        ColumnSpec("sessionId", "int"),
        _s("song"),
        ColumnSpec("status", "int"),
        ColumnSpec("ts", "timestamp_ntz"),
        _s("userAgent"),
        ColumnSpec("userId", "int"),
    ),
    sort_by="ts",
)

# Where a newer player's log, which nests its keys, holds each staging_events column.
PLAYER_LOG_PATHS = (
    "$.track.artist",
    "$.session.auth",
    "$.user.name[0]",
    "$.user.gender",
    "$.session.item",
    "$.user.name[1]",
    "$.track.length",
    "$.session.level",
    "$.user.location",
    "$.event.method",
    "$.event.page",
    "$.user.registration",
    "$.session.id",
    "$.track.title",
    "$.event.status",
    "$.event.ts",
    "$.client.agent",
    "$.user.id",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    "Staging_Songs:",
    (
        ColumnSpec("num_songs", "int"),
        _s("artist_id"),
        ColumnSpec("artist_latitude", "decimal(10,6)"),
        ColumnSpec("artist_longitude", "decimal(10,6)"),
        _s("artist_location"),
        _s("artist_name"),
        _s("song_id"),
        _s("title"),
        ColumnSpec("duration", "decimal(18,0)"),
        ColumnSpec("year", "int"),
    ),
)

FT_SONGPLAYS = TableSpec(
    "ft_songplays",
    "Songplays:",
    (
        ColumnSpec("songplay_id", "bigint", required=True),
        ColumnSpec("start_time", "timestamp_ntz", required=True),
        ColumnSpec("user_id", "int", required=True),
        _s("level", 10),
        _s("song_id", required=True),
        _s("artist_id", required=True),
        ColumnSpec("session_id", "int"),
        _s("location"),
        _s("user_agent"),
    ),
    key=("songplay_id",),
    bucket_by="artist_id",
    sort_by="artist_id",
)

DM_USERS = TableSpec(
    "dm_users",
    "Users:",
    (
        ColumnSpec("user_id", "int", required=True),
        _s("first_name", required=True),
        _s("last_name", required=True),
        _s("gender", 1, required=True),
        _s("level", 10, required=True),
    ),
    key=("user_id",),
    bucket_by="user_id",
)

DM_SONGS = TableSpec(
    "dm_songs",
    "Songs:",
    (
        _s("song_id", required=True),
        _s("title", required=True),
        _s("artist_id", required=True),
        ColumnSpec("year", "int", required=True),
        ColumnSpec("duration", "decimal(18,0)"),
    ),
    key=("song_id",),
    bucket_by="song_id",
    sort_by="artist_id",
)

DM_ARTISTS = TableSpec(
    "dm_artists",
    "Artists:",
    (
        _s("artist_id", required=True),
        _s("name", required=True),
        _s("location"),
        ColumnSpec("latitude", "decimal(10,6)"),
        ColumnSpec("longitude", "decimal(10,6)"),
    ),
    key=("artist_id",),
    bucket_by="artist_id",
    sort_by="artist_id",
)

DM_TIME = TableSpec(
    "dm_time",
    "Time:",
    (
        ColumnSpec("start_time", "timestamp_ntz", required=True),
        ColumnSpec("hour", "int", required=True),
        ColumnSpec("day", "int", required=True),
        ColumnSpec("week", "int", required=True),
        ColumnSpec("month", "int", required=True),
        ColumnSpec("year", "int", required=True),
        ColumnSpec("weekday", "int", required=True),
    ),
    key=("start_time",),
    bucket_by="start_time",
    sort_by="start_time",
)

STAR_TABLES = (FT_SONGPLAYS, DM_USERS, DM_SONGS, DM_ARTISTS, DM_TIME)
STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
# The order of the row-count report: staging first, then fact, then dimensions.
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, FT_SONGPLAYS, DM_USERS, DM_SONGS, DM_ARTISTS, DM_TIME)
SPECS = {t.name: t for t in ALL_TABLES}
