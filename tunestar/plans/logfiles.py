"""Raw log-file health: per-file inventory, re-delivered lines and lines filed
under the wrong day.  All are aggregates over the classified lines, so each is
one scan and at most one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.sources.json_load import ACCEPTED, BLANK, REJECTED, classify_log_lines


def file_date(path: F.Column) -> F.Column:
    """The date written in a log file's name, e.g. '.../2018-11-26-events-000.json';
    NULL for a name without one."""
    return F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})-events[^/]*$", 1).try_cast("date")


def log_file_inventory(lines: DataFrame) -> DataFrame:
    c = classify_log_lines(lines).select("path", "_status", "ts")
    accepted = F.col("_status") == ACCEPTED
    fdate = file_date(F.col("path"))
    return (
        c.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("_status") == BLANK).cast("bigint").alias("n_blank"),
            F.count_if(F.col("_status") == REJECTED).cast("bigint").alias("n_rejected"),
            F.count_if(accepted).cast("bigint").alias("n_accepted"),
            F.min(F.when(accepted, F.col("ts"))).alias("min_ts"),
            F.max(F.when(accepted, F.col("ts"))).alias("max_ts"),
            F.count_if(accepted & (F.to_date(F.col("ts")) < fdate)).cast("bigint").alias("n_late"),
        )
        .select(
            "path", fdate.alias("file_date"), "n_lines", "n_blank", "n_rejected", "n_accepted", "min_ts", "max_ts", "n_late"
        )
    )


def duplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts delivered more than once (blank lines aside)."""
    return (
        lines.where(~F.col("line").rlike(r"^\s*$"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("path").alias("n_files"))
        .where(F.col("n_copies") > 1)
    )


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines whose timestamp falls on another day than their file's."""
    c = classify_log_lines(lines).where((F.col("_status") == ACCEPTED) & F.col("ts").isNotNull())
    fdate = file_date(F.col("path"))
    return c.select(
        "path",
        "line_no",
        "ts",
        fdate.alias("file_date"),
        F.datediff(fdate, F.to_date("ts")).alias("days_late"),
    ).where(F.col("days_late") != 0)


DUPLICATE_LOG_LINES_SQL = """
SELECT line, count(*) AS n_copies, count(DISTINCT path) AS n_files
FROM log_lines WHERE NOT regexp_matches(line, '^\\s*$') GROUP BY line HAVING count(*) > 1
"""
