"""Surrogate keys for the songplay fact.

Ids come from `monotonically_increasing_id`: partition index in the upper
bits, position within the partition in the lower bits.  That is unique and
non-negative without any global sort, single-partition window or driver
round trip, and a retried task re-issues ids from its own partition's range,
so uniqueness survives executor loss.  Ids are not dense.  Appends start
above the current maximum so earlier rows never collide with new ones.

`with_ordered_id` numbers rows without gaps in the order of their columns, so equal
tables get equal ids however they are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.session import materialize


def with_surrogate_id(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Prepend a unique non-negative bigint id column `name`, starting at `start`."""
    ident = (F.monotonically_increasing_id() + F.lit(int(start))).alias(name)
    return df.select(ident, *df.columns)


def next_id(table: DataFrame, name: str) -> int:
    """The first id free for an append: max(id) + 1, or 0 for an empty table."""
    row = table.agg(F.max(name).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def with_ordered_id(df: DataFrame, name: str, start: int = 0, step: int = 1) -> DataFrame:
    """Prepend a bigint column `name`: `start`, `start + step`, ... in the order of all
    columns, the first one first, NULLs before values.

    Rows are sorted by ranges, one task each; a row's number is its place in the
    range after the rows of all ranges before, of which only the counts meet.
    """
    place = F.monotonically_increasing_id()
    ranges = df.repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    placed = materialize(ranges.select(F.struct(*df.columns).alias("row"), F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    ident = (F.col("offset") + F.col("place")) * step + start
    return placed.join(F.broadcast(offsets), "part").select(ident.cast("long").alias(name), "row.*")
