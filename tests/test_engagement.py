"""Adverts, discovery, shared accounts, upgrades and the cube against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from tunestar import jobs
from tunestar.plans import engagement
from tunestar.sources import json_load as J
from tunestar.sources import tables as T
from tunestar.warehouse import track_ids

BY_SQL = {
    "advert_load_by_level": engagement.ADVERT_LOAD_BY_LEVEL_SQL,
    "discovery_rate_weekly": engagement.DISCOVERY_RATE_WEEKLY_SQL,
    "listening_cube": engagement.LISTENING_CUBE_SQL,
    "shared_accounts": engagement.SHARED_ACCOUNTS_SQL,
    "time_to_upgrade": engagement.TIME_TO_UPGRADE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BY_SQL)
def test_matches_sql(spark, name, scale):
    result = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_bag(spark_rows(result), duck_rows(duck(data_dir(scale)), BY_SQL[name], result.columns), name)


def test_songplays_by_track(spark):
    events = track_ids.player_events(T.read_dataset(spark, data_dir("sf0.001"), "nested_log_lines"), full_texts=False)
    songs = {}
    for r in J.classify_song_files(T.song_files(spark, data_dir("sf0.001"))).where("_status = 'accepted'").collect():
        if r.song_id and r.artist_id:
            songs[r.path.rsplit("/", 1)[-1].removesuffix(".json")] = (r.song_id, r.artist_id)
    wanted = {
        (e.ts, e.userId, e.level, *songs[e.track_id], e.sessionId, e.location, e.userAgent)
        for e in events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull()).collect()
        if e.track_id in songs
    }
    fact = jobs.build_songplays_by_track(spark, data_dir("sf0.001"))
    assert_same_bag([tuple(r)[1:] for r in fact.collect()], list(wanted), "songplays")
    assert fact.select("songplay_id").distinct().count() == len(wanted) > 0
