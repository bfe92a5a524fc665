"""Copies of the log that others may see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stand_in(value: Column, kind: str, secret: str) -> Column:
    """A text that stands for `value`: equal for equal values, and not to be traced back
    without the secret, even by trying all values.  NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def pseudonymise_log(events: DataFrame, secret: str, least_users: int = 10) -> DataFrame:
    """One row per row of the log, with stand-ins for users and sessions, and only those
    locations that at least `least_users` users share.

    The secret is part of the query plan: keep plans and event logs of the job private.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")
    people = events.where("location is not null and userId is not null").select("location", "userId").distinct()
    common = people.groupBy(F.col("location").alias("place")).agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least_users)
    return events.join(common, F.col("location") == F.col("place"), "left").select(
        "ts",
        stand_in(F.col("userId"), "user", secret).alias("listener"),
        stand_in(F.col("sessionId"), "session", secret).alias("session"),
        "page",
        "level",
        "gender",
        F.col("place").alias("location"),
        "song",
        "artist",
        "length",
    )
