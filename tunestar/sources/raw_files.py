"""Raw JSON files as they land in storage, read into the record frames the
staging loads take.

* Log files (``log_data/YYYY/MM/YYYY-MM-DD-events-NNN.json``, one JSON object
  per line) become (path, line_no, line).
* Song files (``song_data/A/B/C/TR....json``, one object per file, possibly
  pretty-printed) become (path, body).

Every file below the prefix is read (``recursiveFileLookup``): folder names
are not partition columns here, and without it a nested tree yields no rows.
Song files are read whole, one small file per row.  Log files are split like any
text input, however large they are, and their lines are still numbered exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _file_path() -> F.Column:
    """The file a row comes from, which Spark gives in URL form."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file_path")


def _whole_files(spark: SparkSession, prefix: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(prefix, wholetext=True).select(_file_path(), F.col("value"))


def relative_path(file_path: F.Column, prefix: str) -> F.Column:
    """The file's path below the landing prefix, e.g. 'log_data/2018/11/....json'."""
    base = prefix.rstrip("/").rsplit("/", 1)[0]
    cut = F.regexp_replace(file_path, r"^file:", "")
    return F.regexp_replace(cut, "^" + _regex_escape(base.replace("file:", "")) + "/", "")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def list_files(spark: SparkSession, prefix: str, glob: str = "*.json") -> DataFrame:
    """(path, file) for every file below `prefix`, from the storage's listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(prefix)
    return files.select(relative_path(F.col("path"), prefix).alias("path"), F.col("path").alias("file"))


def read_log_files(spark: SparkSession, prefix: str, glob: str | None = "*.json", files: list[str] | None = None) -> DataFrame:
    """(path, line_no, line) for every line of every log file below `prefix`, or of
    those of them that `files` names.

    Lines end with '\\n'; a '\\r' before it is removed.  A block of a file is read
    in order by one task, so a line's number follows from its place in the block
    and the number of lines in the blocks before.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    block = [_file_path(), F.col("_metadata.file_block_start").alias("block")]
    lines = reader.text(files or prefix).select(*block, "value", F.monotonically_increasing_id().alias("id"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_path", "block")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    )
    return lines.join(blocks, ["file_path", "block"]).select(
        relative_path(F.col("file_path"), prefix).alias("path"),
        (F.col("before") + F.col("id") - F.col("first") + 1).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def read_song_files(spark: SparkSession, prefix: str, glob: str | None = "*.json") -> DataFrame:
    """(path, body) for every song file below `prefix`."""
    files = _whole_files(spark, prefix, glob)
    return files.select(relative_path(F.col("file_path"), prefix).alias("path"), F.col("value").alias("body"))
