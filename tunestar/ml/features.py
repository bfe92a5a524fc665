"""Per-user behaviour features, one aggregate pass over the log.

Counts of each page type, plays, sessions, active days, listening time, the
share of paid activity and the length of the observed history, plus the same
counts per active day so that users observed for different spans compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Page types whose counts describe how a user uses the service.
PAGE_FEATURES = (
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Home",
    "Logout",
    "Settings",
    "Help",
    "About",
    "Error",
    "Upgrade",
    "Downgrade",
    "Submit Upgrade",
    "Submit Downgrade",
    "Save Settings",
)


def _name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def user_profiles(events: DataFrame) -> DataFrame:
    """One row per non-NULL userId with numeric behaviour features."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    page_counts = [F.count_if(F.col("page") == p).cast("double").alias(_name(p)) for p in PAGE_FEATURES]
    agg = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count_distinct("sessionId").cast("double").alias("n_sessions"),
        F.count_distinct(F.to_date("ts")).cast("double").alias("n_days"),
        F.coalesce(F.sum(F.when(F.col("page") == "NextSong", F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        (F.timestamp_diff("HOUR", F.min("ts"), F.max("ts")) / F.lit(24.0)).alias("span_days"),
        F.max((F.col("gender") == "M").cast("double")).alias("is_male"),
        *page_counts,
    )
    per_day = [
        (F.col(c) / F.col("n_days")).alias(f"{c}_per_day")
        for c in ["n_events", "n_sessions", "listen_seconds", *[_name(p) for p in PAGE_FEATURES]]
    ]
    per_session = (F.col(_name("NextSong")) / F.greatest(F.col("n_sessions"), F.lit(1.0))).alias("plays_per_session")
    return agg.select("*", *per_day, per_session).na.fill(0.0)


def feature_columns(profiles: DataFrame) -> list[str]:
    return [c for c in profiles.columns if c != "user_id"]
