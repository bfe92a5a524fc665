"""Keys in the raw logs against plain SQL; misspelt plays against a comparison of all texts."""

from __future__ import annotations

import os
import random

from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck
from tunestar import jobs
from tunestar.operators.similar_text import similar_texts
from tunestar.plans import catalogue, log_keys


def test_log_keys_match_sql(spark):
    con = duck("sf0.001")
    con.execute(f"CREATE VIEW nested_log_lines AS SELECT * FROM read_parquet('{os.path.join(data_dir('sf0.001'), 'nested_log_lines.parquet')}')")
    result = jobs.log_key_inventory(spark, data_dir("sf0.001"))
    assert_same_bag(spark_rows(result), duck_rows(con, log_keys.LOG_KEYS_SQL, result.columns), "log keys")


def test_keys_of_odd_lines():
    keys = log_keys.keys_and_types
    assert keys(' {"a\\u0062": [1, "x", [null], {"c": true}], "d": {}}\r') == {
        ("$.ab", "array"), ("$.ab[*]", "number"), ("$.ab[*]", "string"), ("$.ab[*]", "array"), ("$.ab[*]", "object"),
        ("$.ab[*][*]", "null"), ("$.ab[*].c", "boolean"), ("$.d", "object"),
    }
    assert keys('{"n": ' + "9" * 5000 + "}") == {("$.n", "number")}
    for line in ("", "{}", "[1]", "3", '{"a":1} {"b":2}', '{"a":1,"a":2}', '{"x":{"a":1,"\\u0061":2}}', '{"a":NaN}', '{"a":01}', "{'a':1}", '{"a":1', "[" * 100_000):
        assert keys(line) == set(), line[:40]


def test_keys_that_have_no_text_form(spark):
    lines = spark.createDataFrame([("x/2019-01-02-events.json", '{"\\ud800": 1}'), ("x/undated.json", '{"k": 1}')], "path string, line string")
    rows = {(r.json_path, str(r.first_date)) for r in log_keys.log_key_inventory(lines).collect()}
    assert rows == {("$.?", "2019-01-02"), ("$.k", "None")}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "ä", "ab"]) + text[at + rng.randrange(2) :]
    return text


def test_all_similar_pairs_are_found(spark):
    rng = random.Random(4)
    left = {"".join(rng.choices("abä ", k=rng.choice([0, 3, 9, 10, 11, 19, 20, 29, 30, 47, 101]))) for _ in range(60)}
    right = {changed(rng, text, rng.randrange(6)) for text in left for _ in range(4)} | {"", "a"}
    pairs = similar_texts(
        spark.createDataFrame([(x,) for x in left] + [(None,)], "a string"), spark.createDataFrame([(x,) for x in right] + [(None,)], "b string"), "a", "b"
    )
    wanted = [(a, b, distance(a, b)) for a in left for b in right if distance(a, b) <= len(a) // 10]
    assert len(wanted) > 50
    assert_same_bag(spark_rows(pairs), wanted, "pairs")


def test_pieces_of_texts_are_not_broadcast(spark):
    """They take many times the room of the texts, by which Spark would judge them."""
    texts = spark.range(100).selectExpr("repeat(string(id), 20) AS a")
    plan = similar_texts(texts, texts.withColumnRenamed("a", "b"), "a", "b")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_misspelt_plays_find_the_nearest_song(spark):
    songs = spark.createDataFrame(
        [
            ("S3", "Long Walk Home Again", "The Made Up Band"), ("S2", "Long Walk Home Again", "The Made-Up Band"), ("S1", "Long Talk Home Again", "The Made Up Band"),
            (None, "Nameless", "X"), ("S4", "Short", "X"), ("S5", "short ", "x"), ("S6", None, "X"),
        ],
        "song_id string, title string, artist_name string",
    )
    texts = [
        ("Lng Walk Home Again", "The Made Up Band"), ("long  walk home again", "the made up bnd"), ("Long Walk Home Again", "The Made Up Band"),
        ("SHORT", "X"), ("Shrt", "X"), ("Nameless", "x"), (None, "X"), ("Short", None),
    ]
    events = spark.createDataFrame([("NextSong", 1, *t) for t in texts * 2], "page string, userId int, song string, artist string")
    found = catalogue.match_misspelt_plays(events, songs)
    assert sorted(map(tuple, found.collect())) == [
        ("Lng Walk Home Again", "The Made Up Band", 2, "S3", 1),
        ("SHORT", "X", 2, "S4", 0),
        ("long  walk home again", "the made up bnd", 2, "S3", 1),
    ]
    assert catalogue.match_misspelt_plays(events.limit(0), songs).collect() == []
