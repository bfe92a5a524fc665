"""Erasing users from a stored warehouse, and nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators import star as S
from tunestar.plans import audits
from tunestar.session import materialize
from tunestar.warehouse.publish import SCHEMAS
from tunestar.warehouse.versions import VersionedTables


def erase_cancelled_users(tables: VersionedTables) -> DataFrame:
    """Erase all users who confirmed a cancellation; returns each table's row counts
    before and after (table_name, n_before, n_after).

    Their staging rows go, and so do rows that lost their user id but carry one of
    their session numbers.  Users, songplays and times that only they account for
    leave the star; all other rows stay as they are, songplays with their ids.  Only
    files that hold such rows are rewritten, and all tables change at one moment.
    Older versions and their files still hold the users until they are deleted.
    """
    change = tables.change()
    events = change.read("staging_events")
    users = events.where((F.col("page") == "Cancellation Confirmation") & F.col("userId").isNotNull()).select("userId").distinct()
    theirs = materialize(events.join(users, "userId", "left_semi").select("userId", "sessionId", "page", "ts").distinct())
    lost_id = theirs.where("sessionId is not null").select(F.lit(None).cast("int").alias("userId"), "sessionId")
    change.remove("staging_events", theirs.select("userId", "sessionId").union(lost_id).distinct(), ["userId", "sessionId"])

    times = S.plays(theirs).select(F.col("ts").alias("start_time")).distinct()
    still = S.plays(change.read("staging_events")).select(F.col("ts").alias("start_time"))
    change.remove("dm_time", materialize(times.join(still, "start_time", "left_anti")), ["start_time"])
    erased = theirs.select(F.col("userId").alias("user_id")).distinct()
    change.remove("dm_users", erased, ["user_id"])
    change.remove("ft_songplays", erased, ["user_id"])
    if change.gained:
        change.commit("cancelled users erased")

    before = audits.table_counts({name: change.base.read(name) for name in SCHEMAS})
    after = audits.table_counts({name: change.read(name) for name in SCHEMAS})
    return before.select("table_name", F.col("n_rows").alias("n_before")).join(after.select("table_name", F.col("n_rows").alias("n_after")), "table_name")
