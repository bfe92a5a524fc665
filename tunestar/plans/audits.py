"""Warehouse audits: row counts, NULL checks, duplicate keys, referential
integrity and a column profile.  Each audit is a handful of aggregates and
anti joins, planned with partial aggregation so no key is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.star import FACT_COLUMNS, STAR_SQL_CTES
from tunestar.schema import ALL_TABLES, DM_ARTISTS, DM_SONGS, DM_TIME, DM_USERS, FT_SONGPLAYS, SPECS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Labelled row counts of the seven warehouse tables, in warehouse order."""
    rows = [
        tables[spec.name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit(spec.label).alias("label"), "n_rows"
        )
        for spec in ALL_TABLES
        if spec.name in tables
    ]
    return _union(rows)


def not_null_violations(candidates: Mapping[str, DataFrame]) -> DataFrame:
    """For each required star column, the candidate rows that hold NULL there.

    `candidates` maps a star table name to the rows its insert would write,
    before the NULL check.  The fact's generated id is not a candidate column.
    """
    frames = []
    for spec in (FT_SONGPLAYS, DM_USERS, DM_SONGS, DM_ARTISTS, DM_TIME):
        cols = [c for c in spec.required_columns if c in candidates[spec.name].columns]
        counts = candidates[spec.name].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "n_null").select(
                F.lit(spec.name).alias("table_name"), "column_name", "n_null"
            )
        )
    return _union(frames)


def _key_text(spec_name: str, key: str) -> F.Column:
    c = F.col(key)
    if spec_name == DM_TIME.name:
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    return c.cast("string")


def duplicate_dimension_keys(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Declared dimension keys that occur on more than one row."""
    frames = []
    for spec in (DM_USERS, DM_SONGS, DM_ARTISTS, DM_TIME):
        key = spec.key[0]
        frames.append(
            dims[spec.name]
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(spec.name).alias("table_name"), _key_text(spec.name, key).alias("key_value"), "n_rows")
        )
    return _union(frames)


def star_integrity(star: Mapping[str, DataFrame]) -> DataFrame:
    """Five checks: duplicate fact ids and fact keys missing from a dimension."""
    fact = star[FT_SONGPLAYS.name]
    dup = (
        fact.groupBy("songplay_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_bad"))
        .select(F.lit("duplicate_songplay_id").alias("check_name"), "n_bad")
    )
    frames = [dup]
    for check, dim, key in (
        ("missing_user", DM_USERS.name, "user_id"),
        ("missing_song", DM_SONGS.name, "song_id"),
        ("missing_artist", DM_ARTISTS.name, "artist_id"),
        ("missing_time", DM_TIME.name, "start_time"),
    ):
        keys = star[dim].select(key).distinct()
        missing = fact.select(key).join(keys, key, "left_anti")
        frames.append(missing.agg(F.count(F.lit(1)).alias("n_bad")).select(F.lit(check).alias("check_name"), "n_bad"))
    return _union(frames)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): Spark SQL type, row count and NULL count.

    Each table is scanned once; one aggregate computes its row count and
    every column's NULL count, then the row is unpivoted to one row per column.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("__n_rows")] + [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__null_{i}") for i, c in enumerate(cols)
        ]
        one = df.agg(*aggs)
        stacked = one.select(
            "__n_rows",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(types[c]).alias("data_type"),
                            F.col(f"__null_{i}").alias("n_nulls"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("c"),
        )
        frames.append(
            stacked.select(
                F.lit(name.lower()).alias("table_name"),
                "c.column_name",
                "c.data_type",
                F.col("__n_rows").alias("n_rows"),
                "c.n_nulls",
            )
        )
    return _union(frames)


def profile_warehouse(spark, database: str) -> DataFrame:
    """Profile every table the session catalog lists in `database`."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    return profile_tables({name: spark.table(f"`{database}`.`{name}`") for name in names})


def star_candidates(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The rows each star insert would write, before the NULL check."""
    from tunestar.operators import star as S

    return {
        FT_SONGPLAYS.name: S.songplay_rows(events, songs).select(*FACT_COLUMNS),
        DM_USERS.name: S.build_dm_users(events),
        DM_SONGS.name: S.build_dm_songs(songs),
        DM_ARTISTS.name: S.build_dm_artists(songs),
        DM_TIME.name: S.build_dm_time(events),
    }


__all__ = [
    "SPECS",
    "duplicate_dimension_keys",
    "not_null_violations",
    "profile_tables",
    "star_candidates",
    "star_integrity",
    "table_counts",
]


# The audits in plain SQL (DuckDB dialect) over the staging views.
WAREHOUSE_ROW_COUNTS_SQL = f"""
WITH {STAR_SQL_CTES}
SELECT 'staging_events' AS table_name, 'Staging_Events:' AS label, (SELECT count(*) FROM listen_events) AS n_rows
UNION ALL SELECT 'staging_songs', 'Staging_Songs:', (SELECT count(*) FROM song_catalog)
UNION ALL SELECT 'ft_songplays', 'Songplays:', (SELECT count(*) FROM ft_songplays)
UNION ALL SELECT 'dm_users', 'Users:', (SELECT count(*) FROM dm_users)
UNION ALL SELECT 'dm_songs', 'Songs:', (SELECT count(*) FROM dm_songs)
UNION ALL SELECT 'dm_artists', 'Artists:', (SELECT count(*) FROM dm_artists)
UNION ALL SELECT 'dm_time', 'Time:', (SELECT count(*) FROM dm_time)
"""

_REQUIRED = {
    "ft_songplays": ["start_time", "user_id", "song_id", "artist_id"],
    "dm_users": ["user_id", "first_name", "last_name", "gender", "level"],
    "dm_songs": ["song_id", "title", "artist_id", "year"],
    "dm_artists": ["artist_id", "name"],
    "dm_time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}

NOT_NULL_VIOLATIONS_SQL = f"WITH {STAR_SQL_CTES} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, cols in _REQUIRED.items()
    for c in cols
)

DUPLICATE_DIMENSION_KEYS_SQL = f"""
WITH {STAR_SQL_CTES}
SELECT 'dm_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows FROM dm_users GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'dm_songs', song_id, count(*) FROM dm_songs GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'dm_artists', artist_id, count(*) FROM dm_artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'dm_time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM dm_time GROUP BY start_time HAVING count(*) > 1
"""

STAR_INTEGRITY_SQL = f"""
WITH {STAR_SQL_CTES}
SELECT 'duplicate_songplay_id' AS check_name, CAST(0 AS BIGINT) AS n_bad
UNION ALL SELECT 'missing_user', count(*) FROM ft_songplays f WHERE NOT EXISTS (SELECT 1 FROM dm_users d WHERE d.user_id = f.user_id)
UNION ALL SELECT 'missing_song', count(*) FROM ft_songplays f WHERE NOT EXISTS (SELECT 1 FROM dm_songs d WHERE d.song_id = f.song_id)
UNION ALL SELECT 'missing_artist', count(*) FROM ft_songplays f WHERE NOT EXISTS (SELECT 1 FROM dm_artists d WHERE d.artist_id = f.artist_id)
UNION ALL SELECT 'missing_time', count(*) FROM ft_songplays f WHERE NOT EXISTS (SELECT 1 FROM dm_time d WHERE d.start_time = f.start_time)
"""
