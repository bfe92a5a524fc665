"""Session helpers: a configured SparkSession for stand-alone use, and the
shared folders a job may write to.

Jobs never invent machine-local scratch space.  Intermediate tables,
checkpoints and stream progress go below the folder the cluster names in
``spark.checkpoint.dir`` (falling back to the session's warehouse folder),
which on a cluster is shared storage that survives executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for large clusters: many initial shuffle partitions that adaptive
# execution coalesces to ~128 MB each, skewed partitions split, 256 MB file
# splits, broadcasts only under 64 MB measured at run time, and checkpoint
# files removed by Spark once nothing references them.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tunestar", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the cluster defaults above; keyword settings override them.

    A session that is already running is returned as it is: whoever started
    it owns its configuration.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = dict(CLUSTER_DEFAULTS)
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job scratch."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a home; returns the folder used."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/tunestar-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared root for one job run."""
    return f"{shared_root(spark)}/tunestar/{name}-{uuid.uuid4().hex[:12]}"


def new_database_name(name: str) -> str:
    return f"tunestar_{name}_{uuid.uuid4().hex[:10]}"


def materialize(df):
    """Compute `df` once and keep it as a reliable checkpoint in the shared
    checkpoint folder; plans that read it several times then share one copy,
    its lineage is cut, and a lost executor re-reads it instead of
    recomputing upstream shuffles."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
