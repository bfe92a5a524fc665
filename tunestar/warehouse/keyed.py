"""A star schema whose declared keys are unique.

The plain star keeps every distinct row, so a user seen at two levels has two rows
and joining dm_users doubles that user's songplays.  Here each dimension keeps one row
per key, and a songplay is only kept if all of its keys are there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.keys import with_ordered_id
from tunestar.plans import audits
from tunestar.schema import FT_SONGPLAYS, STAR_TABLES
from tunestar.session import materialize
from tunestar.warehouse.catalog import Warehouse


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """For each key its first row in the order of all columns, whatever order rows come in."""
    others = [c for c in rows.columns if c != key]
    first = rows.groupBy(key).agg(F.min(F.struct(*others)).alias("first"))
    return first.select(*[F.col(key) if c == key else F.col(f"first.{c}") for c in rows.columns])


def build_keyed_star(wh: Warehouse, events: DataFrame, songs: DataFrame, quarantine: str) -> DataFrame:
    """Write the five star tables to an empty warehouse, and what is set aside to new
    folders below `quarantine`, one per table.

    Rows with a NULL in a required column are set aside, and songplays with a key that
    its dimension lacks.  Returns table_name, n_rows (kept), n_merged (dropped for
    another row with their key) and n_set_aside; together they are all candidates.
    """
    wh.create_tables(STAR_TABLES)
    candidates = audits.star_candidates(events, songs)
    counts = []
    # The fact comes last: it needs the finished dimensions.
    for spec in sorted(STAR_TABLES, key=lambda spec: spec.name == FT_SONGPLAYS.name):
        rows = candidates[spec.name]
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required_columns if c in rows.columns])
        if spec.name == FT_SONGPLAYS.name:
            for dimension in STAR_TABLES:
                if dimension.name != spec.name:
                    key = dimension.key[0]
                    there = wh.table(dimension.name).select(F.col(key).alias("_key"), F.lit(True).alias(f"_in_{dimension.name}"))
                    rows = rows.join(there, F.col(key) == F.col("_key"), "left").drop("_key")
                    missing = missing | F.col(f"_in_{dimension.name}").isNull()
        judged = materialize(rows.select(*candidates[spec.name].columns, missing.alias("_missing")))
        aside, whole = judged.where("_missing").drop("_missing"), judged.where("not _missing").drop("_missing")
        aside.write.parquet(f"{quarantine}/{spec.name}")
        kept = with_ordered_id(whole, "songplay_id") if spec.name == FT_SONGPLAYS.name else one_per_key(whole, spec.key[0])
        wh.insert(kept, spec.name)
        stored = wh.table(spec.name).agg(F.count(F.lit(1)).alias("kept"), F.lit(0).alias("whole"), F.lit(0).alias("aside"))
        judgement = judged.agg(F.lit(0), F.count_if(~F.col("_missing")), F.count_if("_missing"))
        counts.append(
            stored.union(judgement)
            .agg(*[F.sum(c).alias(c) for c in stored.columns])
            .select(F.lit(spec.name).alias("table_name"), F.col("kept").alias("n_rows"), (F.col("whole") - F.col("kept")).alias("n_merged"), F.col("aside").alias("n_set_aside"))
        )
    return reduce(lambda a, b: a.union(b), counts)


