"""Plan checks: work stays JVM-side, filters and pruning reach the scans, and
ordered per-user scans never window a whole user in one partition."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tunestar import jobs
from tunestar.plans import activity

LAZY_QUERIES = [
    "top_songs", "top_artists_as_written", "top_artists", "paid_free_ratio", "weekday_activity", "peak_usage_day",
    "warehouse_row_counts", "not_null_violations", "duplicate_dimension_keys", "profile_tables",
    "event_load_errors", "song_load_errors", "log_file_inventory", "duplicate_log_lines", "late_log_lines",
    "daily_active_users", "hourly_plays", "weekday_plays", "session_summary", "sessionize_by_gap",
    "top_songs_per_day", "top_artist_per_location", "level_plays_daily", "user_listening_time", "page_counts",
    "new_listeners_daily", "subscription_changes_daily", "repeat_listens", "error_rate_daily", "song_transitions",
    "churned_users", "artist_name_variants", "title_collisions", "catalogue_song_conflicts", "unmatched_plays",
    "play_match_rate_daily", "plays_by_release_decade", "song_popularity_rank", "approx_daily_active_users",
    "approx_listeners_per_song", "approx_plays_per_user_quantiles", "sample_plays_by_level", "artist_transitions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_pruning_and_pushdown(spark):
    plan = jobs.top_songs(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), IsNotNull(userId), EqualTo(page,NextSong)" in plan
    read = re.findall(r"ReadSchema: struct<([^\n]*)", plan)
    events_schema = [r for r in read if r.startswith("artist:string")][0]
    # The 18-column log is read with only the columns the report uses.
    assert events_schema.startswith("artist:string,level:string,location:string,page:string,sessionId:int")


@pytest.mark.parametrize("name", ["sessionize_by_gap", "song_transitions", "user_level_history"])
def test_ordered_scans_partition_by_time_slice(spark, name):
    df = getattr(activity, name)(jobs.T.listen_events(spark, data_dir("sf0.001")))
    lines = [line for line in _plan(df).split("\n") if "Window [" in line]
    assert lines
    for line in lines:
        partition = line.split("], [")[-2]
        # Windows over rows are keyed by the slice; windows over one row per
        # (key, slice), or over the few session parts of each, may be keyed by the
        # user alone; none is unkeyed.
        assert partition.strip(), "a window without partition columns"
        order = line.split("], [")[-1]
        if order.split(" ")[0].split("#")[0] not in ("_slice", "session_start"):
            assert "_slice" in partition, line
