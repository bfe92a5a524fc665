"""Records that a lenient parser or cast would take for something else."""

from __future__ import annotations

import json

import pytest

from tunestar.sources import json_load as J

EVENT = {"page": "Home", "auth": "Logged In", "level": "free", "ts": 1541106106796, "userId": "7", "length": 1.5}


def loaded(spark, *lines, paths=None):
    df = spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "path string, line_no int, line string")
    return {r.line_no: r for r in J.classify_log_lines(df, paths).collect()}


def event(**changes):
    return json.dumps(EVENT | changes)


def test_white_space_around_the_object_is_accepted(spark):
    rows = loaded(spark, *[f"{a}{event()}{b}" for a, b in (("\t", ""), ("\n ", "\n"), ("", "\t \r"), (" ", " "))])
    assert {r._status for r in rows.values()} == {J.ACCEPTED}


def test_text_after_the_object_is_rejected(spark):
    tails = ["]", "] junk", ',"x"]', ", {}", " {}", ',"x"', "x", '] , ["a"']
    rows = loaded(spark, *[event() + tail for tail in tails], "[]", "[{}]", "7", "null", '"text"')
    assert {r._status for r in rows.values()} == {J.REJECTED}


def test_a_time_that_no_timestamp_holds_rejects_only_its_line(spark):
    rows = loaded(spark, event(ts=99999999999999999), event(ts=-99999999999999999), event())
    assert [rows[i]._status for i in range(3)] == [J.REJECTED, J.REJECTED, J.ACCEPTED]


@pytest.mark.parametrize(("text", "value"), [("1.5", 1.5), (" 2e3 ", 2000.0), ("-.5", -0.5), ("1.5d", None), ("1f", None), ("NaN", None), ("0x1", None)])
def test_numeric_text(spark, text, value):
    row = loaded(spark, event(length=text))[0]
    assert (row._status == J.ACCEPTED) == (value is not None) and row.length == value


def test_decimals_are_cut_whatever_their_length(spark):
    bodies = ['{"duration": 152.9999999999999999999}', '{"duration": "-152.99999999999999999999999"}', '{"artist_latitude": 1.0000009999999999999999}']
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    rows = {r.path: r for r in J.classify_song_files(df).collect()}
    assert [str(rows["0"].duration), str(rows["1"].duration), str(rows["2"].artist_latitude)] == ["152", "-152", "1.000000"]


PATHS = [
    "$.track.artist", "$.session.auth", "$.user.name[0]", "$.user.gender", "$.session.item", "$.user.name[1]", "$.track.length",
    "$.session.level", "$.user.location", "$.event.method", "$.event.page", "$.user.registration", "$.session.id", "$.track.title",
    "$.event.status", "$.event.ts", "$.client.agent", "$.user.id",
]


def test_columns_by_json_path(spark):
    good = {"event": {"page": "Home", "ts": 1541106106796}, "user": {"id": "7", "name": ["Ann", "Lee"]}, "session": {"id": 3}}
    plain = {"event": {"page": "Home"}, "user": {"name": "Ann Lee"}, "track": None}
    repeated = '{"session": {"id": 1, "id": 2}}'
    rows = loaded(spark, json.dumps(good), json.dumps(plain), repeated, paths=PATHS)
    assert [rows[i]._status for i in range(3)] == [J.ACCEPTED, J.ACCEPTED, J.REJECTED]
    assert (rows[0].firstName, rows[0].lastName, rows[0].userId, rows[0].sessionId, rows[0].page) == ("Ann", "Lee", 7, 3, "Home")
    assert (rows[1].firstName, rows[1].lastName, rows[1].artist) == (None, None, None)
    with pytest.raises(ValueError):
        loaded(spark, "{}", paths=PATHS[:3])
