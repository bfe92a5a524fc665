"""Column functions on small made-up rows, and star invariants."""

from __future__ import annotations

import datetime
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir
from tunestar import jobs
from tunestar.functions import (
    blank_as_null,
    calendar_parts,
    concat_text,
    empty_as_null,
    epoch_millis_to_timestamp,
    integer_divide,
    truncate_decimal,
    truncate_utf8,
    weekday_name,
)
from tunestar.functions.time import hour_start, instant_to_ntz, iso_week_start, ntz_to_instant
from tunestar.operators import star as S


def _one(spark, col, data, schema="s string"):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col.alias("x")).collect()]


def test_blank_and_empty(spark):
    rows = [("",), ("  ",), ("\t\n",), (" a ",), (None,)]
    assert _one(spark, blank_as_null(F.col("s")), rows) == [None, None, None, " a ", None]
    assert _one(spark, empty_as_null(F.col("s")), rows) == [None, "  ", "\t\n", " a ", None]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=40), st.integers(1, 12))
def test_truncate_utf8_matches_byte_rule(spark, text, width):
    got = _one(spark, truncate_utf8(F.col("s"), width), [(text,)])[0]
    expected = text.encode("utf-8")[:width].decode("utf-8", errors="ignore")
    assert got == (text if len(text.encode("utf-8")) <= width else expected)


def test_truncate_examples(spark):
    rows = [("Male",), ("é",), ("aé",), ("日本語",)]
    assert _one(spark, truncate_utf8(F.col("s"), 1), rows) == ["M", "", "a", ""]
    assert _one(spark, truncate_utf8(F.col("s"), 4), rows) == ["Male", "é", "aé", "日"]


def test_integer_divide_and_concat(spark):
    df = spark.createDataFrame([(82, 22), (3, 0), (None, 1)], "a long, b long")
    got = [r[0] for r in df.select(integer_divide(F.col("a"), F.col("b"))).collect()]
    assert got == [3, None, None]
    lines = [r[0] for r in df.select(concat_text("x", F.col("a"), ":", F.col("b"))).collect()]
    assert lines == ["x82:22", "x3:0", None]


def test_truncate_decimal_cuts_toward_zero(spark):
    rows = [("41.1496109",), ("-8.6109939",), ("152.92",), ("10000.5",), ("abc",), ("1e2",)]
    got = _one(spark, truncate_decimal(F.col("s"), 10, 6), rows)
    assert got[:2] == [decimal.Decimal("41.149610"), decimal.Decimal("-8.610993")]
    assert got[3] is None and got[4] is None and got[5] == decimal.Decimal("100.000000")
    assert _one(spark, truncate_decimal(F.col("s"), 18, 0), [("152.92",), ("-0.5",)]) == [decimal.Decimal(152), decimal.Decimal(0)]


def test_calendar_parts_across_year_end(spark):
    df = spark.createDataFrame([("2018-12-30 23:59:59",), ("2018-12-31 00:00:00",), ("2019-01-06 12:00:00",)], "s string")
    parts = df.select(*calendar_parts(F.col("s").cast("timestamp_ntz"))).collect()
    assert [(r.week, r.year, r.weekday) for r in parts] == [(52, 2018, 0), (1, 2018, 1), (1, 2019, 0)]
    names = [r[0] for r in spark.range(8).select(weekday_name(F.col("id").cast("int"))).collect()]
    assert names == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_conversions_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1546128000123,)], "ms long")
        ts = df.select(epoch_millis_to_timestamp(F.col("ms")).alias("t"))
        row = ts.select(
            "t",
            instant_to_ntz(ntz_to_instant(F.col("t"))).alias("back"),
            hour_start(F.col("t")).alias("h"),
            iso_week_start(F.col("t")).alias("w"),
        ).first()
        assert row.t == datetime.datetime(2018, 12, 30, 0, 0, 0, 123000)
        assert row.back == row.t and row.h == datetime.datetime(2018, 12, 30, 0, 0)
        assert row.w == datetime.date(2018, 12, 24)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_star_ignores_repeats_and_partitioning(spark):
    events = jobs.T.listen_events(spark, data_dir("sf0.001"))
    songs = jobs.T.song_catalog(spark, data_dir("sf0.001"))
    noisy = events.unionByName(events).repartition(5)
    base, again = S.build_star(events, songs), S.build_star(noisy, songs.unionByName(songs).repartition(3))
    for name in ("dm_users", "dm_songs", "dm_artists", "dm_time"):
        assert_same_bag(spark_rows(again[name]), spark_rows(base[name]), name)
    assert_same_bag(spark_rows(again["ft_songplays"], S.FACT_COLUMNS), spark_rows(base["ft_songplays"], S.FACT_COLUMNS), "fact")
