"""Raw JSON files round trip: the landed text tables are written out as files
in their folder layout, read back by the file readers and loaded."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import duckdb

from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir
from tunestar.sources.raw_files import read_log_files


def _land(scratch_dir: str, scale: str) -> str:
    root = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex[:8]}")
    folder = data_dir(scale)
    files = defaultdict(list)
    for path, line_no, line in duckdb.sql(
        f"SELECT path, line_no, line FROM read_parquet('{folder}/log_lines.parquet') ORDER BY path, line_no"
    ).fetchall():
        files[path].append(line)
    for path, lines in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    for path, body in duckdb.sql(f"SELECT path, body FROM read_parquet('{folder}/song_files.parquet')").fetchall():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return root


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"blocks-{uuid.uuid4().hex[:8]}", "log_data")
    os.makedirs(root)
    expected = []
    for name, n in (("a.json", 500), ("b.json", 1), ("c.json", 90)):
        lines = ["x" * (i % 37) + str(i) for i in range(n)]
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\n" * (n > 1))
        expected += [(f"log_data/{name}", i + 1, line) for i, line in enumerate(lines)]
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")
    try:
        result = read_log_files(spark, root)
        assert_same_bag(spark_rows(result), expected, "lines")
    finally:
        spark.conf.set(key, before)
