"""Tables kept as lists of files, so that several of them change at one moment.

Data files are never changed.  A change writes new ones and then appends one small
file to the log, which names the files that each table gains (+1) and loses (-1).
That file appears whole or not at all: readers see all of a change or none of it,
a change that fails or stops midway leaves every table as it was, and a version
once read stays readable.  One writer at a time.

Rows are removed by rewriting only the files that hold them.  Files that no version
in use names can be deleted by the storage's own retention rules.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG = "version long, label string, name string, file string, change int"


class Version:
    """The tables as one version of the log has them."""

    def __init__(self, tables: VersionedTables, number: int, files: dict[str, list[str]]):
        self.tables = tables
        self.number = number  # -1 before the first change
        self.files = files

    def read(self, name: str) -> DataFrame:
        return self.tables.read_files(name, self.files.get(name, []))


class VersionedTables:
    """A folder of named tables; `schemas` gives each one's columns as DDL."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG)

    def read_files(self, name: str, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*map(unquote, files))

    def version(self, number: int | None = None) -> Version:
        """The newest version, or an earlier one."""
        log = self._log()
        if number is not None:
            log = log.where(F.col("version") <= number)
        files: dict[str, list[str]] = {}
        newest = -1
        held = log.groupBy("name", "file").agg(F.sum("change").alias("held"), F.max("version").alias("version"))
        for name, file, there, version in held.collect():
            newest = max(newest, version)
            if there > 0 and file:
                files.setdefault(name, []).append(file)
        return Version(self, newest, files)

    def has(self, label: str) -> bool:
        """Whether a change with this label has been committed."""
        return not self._log().where(F.col("label") == label).isEmpty()

    def change(self) -> Change:
        return Change(self, self.version())


class Change:
    """New contents of some tables, invisible to others until `commit`."""

    def __init__(self, tables: VersionedTables, base: Version):
        self.tables = tables
        self.base = base
        self.gained: dict[str, list[str]] = {}
        self.lost: dict[str, list[str]] = {}

    def files(self, name: str) -> list[str]:
        lost = set(self.lost.get(name, []))
        return [f for f in self.base.files.get(name, []) + self.gained.get(name, []) if f not in lost]

    def read(self, name: str) -> DataFrame:
        """The table with this change's own work done so far."""
        return self.tables.read_files(name, self.files(name))

    def append(self, name: str, rows: DataFrame) -> None:
        folder = f"{self.tables.root}/{name}/{uuid.uuid4().hex}"
        schema = self.tables.read_files(name, []).schema
        rows.select(*[F.col(f"`{c.name}`").cast(c.dataType) for c in schema]).write.parquet(folder)
        stored = self.tables.spark.read.schema(schema).parquet(folder)
        # The storage's listing names the files, but writes file:///a for file:/a.
        # Without any row there is nothing to keep.
        self.adopt(name, [] if stored.isEmpty() else [re.sub("^([a-z]+):///", r"\1:/", f) for f in stored.inputFiles()])

    def adopt(self, name: str, files: Iterable[str]) -> None:
        """Append rows that are already stored, without writing or reading them again.

        `files` are Parquet files, named as `_metadata.file_path` has them, that hold the
        table's columns with its types; other columns are ignored.  They belong to the
        table then.
        """
        self.gained.setdefault(name, []).extend(files)

    def clear(self, name: str) -> None:
        self.lost.setdefault(name, []).extend(self.files(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        old = self.files(name)
        self.append(name, rows)
        self.lost.setdefault(name, []).extend(old)

    def remove(self, name: str, keys: DataFrame, columns: list[str], among: Column | None = None) -> list[str]:
        """Remove the rows that equal a row of `keys` in `columns` (NULL equals NULL).
        Returns the files that held them, which are replaced.

        `among` is a condition that all of them meet, such as a period; it lets the
        search skip files by their statistics.
        """
        if not self.files(name):
            return []
        found = self.read(name).where(F.lit(True) if among is None else among).select(*columns, F.col("_metadata.file_path").alias("file"))
        keys = keys.select(*columns).alias("k")
        held = found.alias("r").join(keys, self._same("r", columns), "left_semi").select("file").distinct().collect()
        files = [r.file for r in held]
        if not files:
            return []
        rest = self.tables.read_files(name, files).alias("r").join(keys, self._same("r", columns), "left_anti")
        self.append(name, rest)
        self.lost.setdefault(name, []).extend(files)
        return files

    @staticmethod
    def _same(rows: str, columns: list[str]) -> list[Column]:
        return [F.col(f"{rows}.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns]

    def commit(self, label: str = "") -> int:
        """Make the change visible; returns the new version's number."""
        version = self.base.number + 1
        entries = [(version, label, "", "", 0)]
        for files, change in ((self.gained, 1), (self.lost, -1)):
            entries += [(version, label, name, file, change) for name, some in files.items() for file in some]
        self.tables.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.tables.root}/log")
        return version
