"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import os
import uuid

from tests.conftest import data_dir
from tunestar.__main__ import available_jobs, main


def test_cli_writes_job_output(spark, scratch_dir):
    assert {"run_etl", "top_songs", "stream_plays_per_hour"} <= set(available_jobs())
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    main(["paid_free_ratio", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].label == "Ratio: "
