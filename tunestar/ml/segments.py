"""Behaviour segments: k-means over standardized per-user profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.ml.features import user_profiles
from tunestar.session import materialize

# Rate features describe behaviour independent of how long a user was seen.
SEGMENT_FEATURES = (
    "n_events_per_day",
    "n_sessions_per_day",
    "listen_seconds_per_day",
    "plays_per_session",
    "paid_share",
    "n_thumbs_up_per_day",
    "n_thumbs_down_per_day",
    "n_add_to_playlist_per_day",
    "n_add_friend_per_day",
    "n_roll_advert_per_day",
    "n_home_per_day",
    "n_help_per_day",
    "n_error_per_day",
)


def user_segments(events: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """user_id, segment (0..k-1) and the profile features it was clustered on.

    The same log and seed give the same segments: the clustering sees the same
    rows in the same partitions and order, without the last digits, which depend
    on the order of sums, and segments are numbered by their centres.
    """
    rounded = [F.round(c, 6).alias(c) for c in SEGMENT_FEATURES]
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    profiles = materialize(
        user_profiles(events).select("user_id", *rounded).repartition(parts, "user_id").sortWithinPartitions("user_id")
    )
    stages = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=30),
        ]
    )
    model = stages.fit(profiles)
    centres = [[round(float(x), 6) for x in centre] for centre in model.stages[-1].clusterCenters()]
    number = {i: n for n, i in enumerate(sorted(range(len(centres)), key=centres.__getitem__))}
    renumbered = F.array(*[F.lit(number[i]) for i in range(len(centres))])[F.col("segment")]
    out = model.transform(profiles)
    return out.select(F.col("user_id").cast("int"), renumbered.alias("segment"), *SEGMENT_FEATURES)
