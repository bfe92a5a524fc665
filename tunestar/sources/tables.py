"""Readers for the landed Parquet datasets.

`listen_events` and `song_catalog` are already in the typed staging shape;
`log_lines` and `song_files` hold the raw JSON text as it lands.  Each reader
takes the folder that holds the datasets, so Catalyst can push filters and
column pruning into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "song_files")
