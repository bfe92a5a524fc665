"""Top-k rows per group without gathering a hot group in one task.

Stage one ranks within (group, hash bucket of the row) and keeps k rows per
bucket; stage two ranks the at most k * buckets survivors of each group.  The
result equals a single window per group, because every row of the true top k
is also in the top k of its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Sequence[str],
    rank_col: str = "rank",
    buckets: int = 32,
) -> DataFrame:
    """Keep the first k rows of each group in `order` (a total order), with a
    1-based `rank_col`.  `spread` names columns that vary within a group and
    are used to split it into `buckets` parts for the first stage."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    second = Window.partitionBy(*group).orderBy(*order)
    stage1 = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return stage1.withColumn(rank_col, F.row_number().over(second).cast("int")).where(F.col(rank_col) <= k)
