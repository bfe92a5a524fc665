"""Song recommendations by collaborative filtering on implicit play counts.

Play counts per (user, catalogue song) come from the songplay fact.  ALS with
implicit preferences learns user and song factors; each user gets the top
songs they have not played yet.  Song ids are mapped to dense integer indices
by ranking the distinct ids in range-partitioned order (per-partition counts
give each partition's offset), so the id map never passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import materialize


def dense_index(values: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Map each distinct value of `col` to a dense int in [0, n).

    Values are range-partitioned and checkpointed so partition contents are
    fixed; each partition's offset is the count of values in earlier
    partitions (one small row per partition).
    """
    partitions = partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = values.select(col).distinct().repartitionByRange(partitions, col).withColumn("_p", F.spark_partition_id())
    keys = keys.checkpoint()
    sizes = keys.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    within = keys.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(col)) - 1)
    return within.join(F.broadcast(offsets), "_p").select(col, (F.col("_off") + F.col("_r")).cast("int").alias(out))


def recommend_songs(fact: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10, seed: int = 3) -> DataFrame:
    """Top-k unplayed catalogue songs per user: user_id, rank, song_id, score."""
    # Counted once: the index, the model and the search for unplayed songs all read the counts.
    counts = materialize(fact.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")))
    index = dense_index(counts, "song_id", "song_ix")
    ratings = materialize(counts.join(index, "song_id"))
    als = ALS(
        userCol="user_id", itemCol="song_ix", ratingCol="plays", implicitPrefs=True, rank=rank, maxIter=max_iter,
        regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=seed,
    )
    model = als.fit(ratings)
    # A user's k unplayed songs are among their k + (songs played) best ones.
    # Users are asked for in bands of that number, at most one per power of two.
    played = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs"))
    played = played.withColumn("band", F.length(F.bin("songs"))).checkpoint()
    bands = played.groupBy("band").agg(F.max("songs").alias("most")).collect()
    if not bands:
        return fact.sparkSession.createDataFrame([], "user_id int, rank int, song_id string, score double")
    recs = reduce(
        DataFrame.union, [model.recommendForUserSubset(played.where(F.col("band") == b["band"]), k + b["most"]) for b in bands]
    )
    flat = recs.select("user_id", F.posexplode("recommendations").alias("_pos", "_r")).select(
        "user_id", F.col("_r.song_ix").alias("song_ix"), F.col("_r.rating").alias("score")
    )
    unplayed = flat.join(ratings.select("user_id", "song_ix"), ["user_id", "song_ix"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), "song_ix")
    top = unplayed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(index, "song_ix").select("user_id", "rank", "song_id", F.col("score").cast("double"))
