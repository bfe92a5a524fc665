"""Star builders, reports and audits against their plain-SQL statements."""

from __future__ import annotations

import pytest
from tests.conftest import data_dir
from tunestar import jobs
from tunestar.plans import audits


def test_fact_ids_unique_and_non_negative(spark):
    fact = jobs.build_ft_songplays(spark, data_dir("sf0.01"))
    stats = fact.selectExpr("count(*) n", "count(distinct songplay_id) d", "min(songplay_id) m").first()
    assert stats["n"] == stats["d"] and stats["m"] >= 0


def test_profile_covers_every_column(spark):
    prof = jobs.profile_tables(spark, data_dir("sf0.01")).collect()
    assert len(prof) == 18 + 10 + 9 + 5 + 5 + 5 + 7
    types = {(r.table_name, r.column_name): r.data_type for r in prof}
    assert types[("ft_songplays", "songplay_id")] == "bigint"
    assert types[("dm_time", "start_time")] == "timestamp_ntz"
    assert types[("dm_artists", "latitude")] == "decimal(10,6)"
    counts = {r.table_name: r.n_rows for r in prof}
    expected = {r.table_name: r.n_rows for r in jobs.warehouse_row_counts(spark, data_dir("sf0.01")).collect()}
    assert counts == expected
