"""Charts, skips, retention, session lengths and peak load."""

from __future__ import annotations

import datetime
import os

import pytest

from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from tunestar import jobs
from tunestar.plans import charts

BY_SQL = {
    "weekly_song_chart": charts.WEEKLY_SONG_CHART_SQL,
    "skip_rate_by_song": charts.SKIP_RATE_BY_SONG_SQL,
    "artist_retention": charts.ARTIST_RETENTION_SQL,
    "session_length_distribution": charts.SESSION_LENGTH_DISTRIBUTION_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BY_SQL)
def test_matches_sql(spark, name, scale):
    if not os.path.exists(data_dir(scale)):
        pytest.skip(f"no {scale} tables")
    result = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_bag(spark_rows(result), duck_rows(duck(data_dir(scale)), BY_SQL[name], result.columns), name)


def test_peak_streams_match_a_sweep(spark):
    rows = set()
    for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "listen_events.parquet")).where("page = 'NextSong'").collect():
        if r.userId is not None and r.length and r.length > 0:
            rows.add((r.userId, r.sessionId, r.ts, r.ts + datetime.timedelta(microseconds=round(r.length * 1e6))))
    moments = {start for _, _, start, _ in rows}
    for _, _, start, end in rows:
        midnight = datetime.datetime.combine(start.date() + datetime.timedelta(days=1), datetime.time())
        if midnight < end:
            moments.add(midnight)
    peaks = {}
    for at in sorted(moments):
        n = len({(user, session) for user, session, start, end in rows if start <= at < end})
        if n > peaks.get(at.date(), (0, None))[0]:
            peaks[at.date()] = (n, at)
    result = spark_rows(jobs.peak_concurrent_streams(spark, data_dir("sf0.001")))
    assert_same_bag(result, [(day, n, at) for day, (n, at) in peaks.items()], "peak_concurrent_streams")
