"""Intermediate results of the training-data operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import new_workspace


BROADCAST_ROWS = 1_000_000  # longer tables are joined by shuffling


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """`df` (one word or id per row) marked for broadcast if a count proves it small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("merge")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in the cluster's shared folder, and read back.

    What reads the result neither repeats the work nor depends on the executors
    that did it.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
