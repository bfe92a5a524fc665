"""Physical layouts for the star tables.

* Bucketed fact: rows with one artist_id share a bucket file, sorted by
  artist_id, so a join with an artist table bucketed the same way plans with
  no exchange on either side.
* Range-sorted time dimension: files cover disjoint start_time ranges with
  rows sorted inside, so Parquet min/max statistics let time-range reads skip
  most files.
* Partitioned export: one folder per (year, month) of play, so readers prune
  folders by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.keys import with_surrogate_id


def write_bucketed(
    df: DataFrame, table: str, key: str, buckets: int, path: str | None = None, id_column: str | None = None
) -> None:
    """Save `df` as a catalog table bucketed and sorted by `key`.

    Rows are hash-partitioned on `key` into `buckets` partitions first, so
    each task writes exactly one bucket file.  With `id_column`, a unique id
    is added after that shuffle, inside the writing tasks.
    """
    rows = df.repartition(buckets, F.col(key))
    if id_column:
        rows = with_surrogate_id(rows, id_column)
    writer = (
        rows.write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_range_sorted(df: DataFrame, path: str, key: str, partitions: int) -> None:
    """Write files that each cover a disjoint range of `key`, sorted inside."""
    (
        df.repartitionByRange(partitions, F.col(key))
        .sortWithinPartitions(key)
        .write.parquet(path)
    )


def write_by_year_month(df: DataFrame, path: str, ts: str, id_column: str | None = None, files_per_month: int = 1) -> None:
    """Write Parquet folders year=Y/month=M by the calendar month of `ts`.

    Rows are clustered by (year, month) before the write so each folder
    holds few files; `files_per_month` spreads a month over that many tasks
    (a salt), so one busy month does not become one task.  With `id_column`,
    a unique id is added after the shuffle, inside the writing tasks.
    """
    dated = df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_month))
    rows = dated.repartition("year", "month", salt)
    if id_column:
        rows = with_surrogate_id(rows, id_column)
    rows.write.partitionBy("year", "month").parquet(path)


def folder_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per (year, month) folder, read back from the written files."""
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
