"""Write-once folders: the idempotent output step of batch-by-batch jobs.

Each try at writing a folder gets its own ``attempt=<n>`` subfolder, and only
one with Spark's success marker counts.  What a try left behind when its driver
stopped, even between moving two files into place, is never read and never
added to.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True


def _attempts(spark: SparkSession, folder: str) -> tuple[str | None, str]:
    """The committed attempt, if any, and the path for the next one."""
    for n in count():
        path = f"{folder}/attempt={n}"
        if _exists(spark, f"{path}/_SUCCESS"):
            return path, path
        if not _exists(spark, path):
            return None, path


def committed(spark: SparkSession, folder: str) -> str | None:
    """Where the committed rows of `folder` lie, or None."""
    return _attempts(spark, folder)[0]


def write_once(df: DataFrame, folder: str) -> bool:
    """Write `df` to `folder` unless an earlier attempt committed; returns
    whether it wrote.

    A replayed micro-batch or merge step carries the same input as the attempt
    that committed, so skipping it keeps the output exactly once.
    """
    done, path = _attempts(df.sparkSession, folder)
    if done:
        return False
    df.write.parquet(path)
    return True


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The committed rows below `folder`, which holds one write-once folder
    ``batch=<n>`` per micro-batch."""
    try:
        rows = spark.read.schema(f"{schema}, batch bigint, attempt int").parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    # A batch is only tried again where the attempt before did not commit, and
    # only the newest batch can still be without a commit.
    last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    newest = last.orderBy(F.desc("batch")).first()
    if newest and not _exists(spark, f"{folder}/batch={newest['batch']}/attempt={newest['attempt']}/_SUCCESS"):
        last = last.where(F.col("batch") < newest["batch"])
    return rows.join(last, ["batch", "attempt"], "left_semi").drop("batch", "attempt")
