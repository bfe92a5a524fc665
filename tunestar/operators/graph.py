"""PageRank over a weighted directed graph held as DataFrames.

Each iteration is one join of the (normalised) edges with the current ranks
and one aggregate; the mass of nodes without out-edges is spread evenly.  The
rank table is checkpointed every iteration (reliable checkpoint in the
cluster's checkpoint folder), which both materialises it once and cuts the
lineage, so iterations cost the same however many have run and a lost
executor recomputes one step, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import ensure_checkpoint_dir


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Ranks for `nodes` (column `node`) over `edges` (src, dst, weight).

    r(B) = (1 - d)/N + d * (sum_A r(A) w(A,B)/W(A) + D/N), where D is the rank
    held by nodes with no out-weight.  Iterates until the summed absolute
    change is below `tolerance`; raises RuntimeError if it is not after
    `max_iterations`.  Returns (node, rank).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
        .checkpoint()
    )
    has_out = out_weight.select(F.col("src").alias("node")).checkpoint()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        contrib = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_c")
        )
        dangling = ranks.join(has_out, "node", "left_anti").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d"))
        updated = (
            nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
            .withColumn("_one", F.lit(1))
            .join(F.broadcast(dangling.withColumn("_one", F.lit(1))), "_one")
            .select("node", (F.lit(base) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.col("_d") / F.lit(n))).alias("rank"))
            .checkpoint()
        )
        change = updated.join(ranks.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
        ranks = updated
        if change < tolerance:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")
