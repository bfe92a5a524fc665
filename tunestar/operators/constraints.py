"""NOT NULL enforcement and key checks for tables whose keys are not enforced."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RequiredColumnIsNull(RuntimeError):
    """Raised (from the failed Spark job) when a required column holds NULL."""


def enforce_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Make any row with a NULL in `columns` fail the job that evaluates it.

    The check runs inside the write itself, so a failing insert aborts its job
    and the commit protocol leaves the target table unchanged.
    """
    required = set(columns)
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in required:
            msg = F.lit(f"NOT NULL violated: {table}.{name} is NULL")
            c = F.when(c.isNull(), F.raise_error(msg)).otherwise(c)
        out.append(c.alias(name))
    return df.select(*out)


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row: the number of NULLs in each column (named after the column)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
