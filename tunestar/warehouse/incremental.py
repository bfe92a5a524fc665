"""Incremental, exactly-once loading of log files into staging_events.

State lives in one folder:

* ``staging/load_run=<n>/``  accepted rows of run n (the 18 staging columns)
* ``quarantine/load_run=<n>/`` rejected lines of run n
* ``ledger/``                 one row per loaded path: run, rows loaded, rows rejected

A run picks the paths absent from the ledger, appends its rows under a fresh
run id, and only then appends the ledger rows, as one file that appears whole or
not at all.  That file is the commit point: readers see staging rows of
committed runs only, so a run stopped midway is invisible and its paths are
picked up again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tunestar.schema import STAGING_EVENTS
from tunestar.session import materialize
from tunestar.sources import json_load as J
from tunestar.sources.raw_files import list_files, read_log_files

_LEDGER_SCHEMA = "path string, load_run string, rows_loaded bigint, rows_rejected bigint"


class IncrementalLogLoader:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    @property
    def _ledger_path(self) -> str:
        return f"{self.state_dir}/ledger"

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)

    def _committed_runs(self) -> DataFrame:
        return self.ledger().select("load_run").distinct()

    def staging_events(self) -> DataFrame:
        """The staging rows of committed runs, in staging_events shape."""
        try:
            rows = self.spark.read.parquet(f"{self.state_dir}/staging")
        except AnalysisException:
            return self.spark.createDataFrame([], ", ".join(f"`{c.name}` {c.data_type}" for c in STAGING_EVENTS.columns))
        return rows.join(self._committed_runs(), "load_run", "left_semi").select(*STAGING_EVENTS.column_names)

    def quarantine(self) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.state_dir}/quarantine")
        return rows.join(self._committed_runs(), "load_run", "left_semi").drop("load_run")

    def run(self, lines: DataFrame) -> int:
        """Load every path of `lines` not loaded before; returns the number of
        paths this run committed."""
        run_id = uuid.uuid4().hex
        new_paths = materialize(lines.select("path").distinct().join(self.ledger().select("path"), "path", "left_anti"))
        first, last = new_paths.agg(F.min("path"), F.max("path")).first()
        if first is None:
            return 0
        # The bounds reach the scan, which skips the parts that hold older files only.
        batch = lines.where(F.col("path").between(first, last)).join(new_paths, "path", "left_semi")
        classified = J.classify_log_lines(batch)
        staging = f"{self.state_dir}/staging"
        quarantine = f"{self.state_dir}/quarantine"
        # Run ids are fresh, so appending a run partition never touches the
        # rows of another run.  Staging keeps the source path for the ledger.
        accepted = classified.where(F.col("_status") == J.ACCEPTED).select("path", *STAGING_EVENTS.column_names)
        accepted.withColumn("load_run", F.lit(run_id)).write.mode("append").partitionBy("load_run").parquet(staging)
        rejected = J.rejected_rows(classified, ["path", "line_no", "line"])
        rejected.withColumn("load_run", F.lit(run_id)).write.mode("append").partitionBy("load_run").parquet(quarantine)

        # Per-path counts come from what this run wrote, not from a new parse.
        def counts(folder: str, name: str) -> DataFrame:
            try:
                written = self.spark.read.parquet(folder).where(F.col("load_run") == run_id)
            except AnalysisException:
                return self.spark.createDataFrame([], f"path string, {name} bigint")
            return written.groupBy("path").agg(F.count(F.lit(1)).alias(name))

        entries = (
            batch.select("path")
            .distinct()
            .join(counts(staging, "rows_loaded"), "path", "left")
            .join(counts(quarantine, "rows_rejected"), "path", "left")
            .select(
                "path",
                F.lit(run_id).alias("load_run"),
                F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            )
        )
        entries = materialize(entries)
        n = entries.count()
        if n:
            # One row per file loaded; several output files could be cut off between two of them.
            entries.coalesce(1).write.mode("append").parquet(self._ledger_path)
        return n

    def run_landed(self, prefix: str, glob: str = "*.json") -> int:
        """Load the log files below `prefix` that are new; only those are opened."""
        new = list_files(self.spark, prefix, glob).join(self.ledger(), "path", "left_anti")
        files = [r.file for r in new.select("file").collect()]
        return self.run(read_log_files(self.spark, prefix, glob, files)) if files else 0

    def loaded_files(self) -> DataFrame:
        """One row per loaded path: rows appended and rows rejected."""
        return self.ledger().select("path", "rows_loaded", "rows_rejected")
