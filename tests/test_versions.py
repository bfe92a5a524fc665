"""Tables that change together: what readers see, which files are rewritten, and the
jobs built on them.  All log lines and users are made up for the tests."""

from __future__ import annotations

import json
import os
import random
import tempfile
from glob import escape, glob
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir
from tunestar.operators import star as S
from tunestar.operators.keys import with_ordered_id
from tunestar.session import shared_root
from tunestar.sources import json_load as J
from tunestar.sources import tables as T
from tunestar.warehouse import track_ids
from tunestar.warehouse.corrections import COMPACT_AFTER, CorrectableWarehouse
from tunestar.warehouse.erasure import erase_cancelled_users
from tunestar.warehouse.incremental import IncrementalLogLoader
from tunestar.warehouse.keyed import build_keyed_star
from tunestar.warehouse.publish import SCHEMAS, PublishedWarehouse, with_kept_ids
from tunestar.warehouse.versions import VersionedTables


def folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="versions 100% "), name)


def test_changes_are_seen_whole_and_rewrite_only_what_they_must(spark):
    tables = VersionedTables(spark, folder("t"), {"a": "k int, v string", "b": "n long"})
    assert tables.version().number == -1 and tables.version().read("a").count() == 0
    change = tables.change()
    for k in range(4):
        change.append("a", spark.createDataFrame([(k, "x"), (k + 10, None), (None, None)], "k int, v string"))
    change.append("b", spark.range(3).withColumnRenamed("id", "n"))
    assert tables.version().number == -1
    change.commit("first")
    old = tables.version()
    change = tables.change()
    change.remove("a", spark.createDataFrame([(2, "x"), (11, None), (3, "y")], "k int, v string"), ["k", "v"])
    change.replace("b", spark.range(1).withColumnRenamed("id", "n"))
    assert len(change.lost["a"]) == 2
    change.commit()
    new = tables.version()
    assert sorted(r.k for r in new.read("a").where("k is not null").collect()) == [0, 1, 3, 10, 12, 13]
    assert new.read("a").where("k is null").count() == 4 and new.read("b").count() == 1
    assert old.read("a").count() == 12 and tables.version(0).read("b").count() == 3
    assert tables.has("first") and not tables.has("second")
    change = tables.change()
    change.remove("a", spark.createDataFrame([(None, None)], "k int, v string"), ["k", "v"])
    assert change.read("a").count() == 6


def test_ordered_ids_do_not_depend_on_partitions(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"v{i}") for i in range(500)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "a int, b string")
    one, other = (sorted(map(tuple, with_ordered_id(df.repartition(n), "id", 10, 2).collect())) for n in (1, 9))
    assert one == other and [r[0] for r in one] == list(range(10, 1010, 2))
    assert [r[1] for r in one] == sorted(r[0] for r in rows)


def staged(spark, scale):
    """The seven tables filled from the typed datasets."""
    tables = VersionedTables(spark, folder("wh"), SCHEMAS)
    events, songs = T.listen_events(spark, data_dir(scale)), T.song_catalog(spark, data_dir(scale))
    change = tables.change()
    for name, rows in {"staging_events": events, "staging_songs": songs, **S.build_star(events, songs)}.items():
        change.append(name, rows)
    change.commit()
    return tables


def same_star(now, events, songs, label=""):
    """The stored star equals a fresh build; returns the songplays by id."""
    for name, rows in S.build_star(events, songs).items():
        columns = [c for c in rows.columns if c != "songplay_id"]
        assert_same_bag(spark_rows(now(name), columns), spark_rows(rows, columns), f"{label} {name}")
    plays = {r[0]: tuple(r)[1:] for r in now("ft_songplays").collect()}
    assert len(plays) == now("ft_songplays").count()
    return plays


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_users_leave_nothing_behind(spark, scale):
    tables = staged(spark, scale)
    before = tables.version()
    events = before.read("staging_events").toPandas()
    users = set(events[events.page == "Cancellation Confirmation"].userId.dropna())
    sessions = set(events[events.userId.isin(users)].sessionId)
    doomed = events.userId.isin(users) | events.userId.isna() & events.sessionId.isin(sessions)
    counts = {r.table_name: (r.n_before, r.n_after) for r in erase_cancelled_users(tables).collect()}
    assert counts["staging_events"] == (len(events), len(events) - doomed.sum()) and 0 < doomed.sum()
    now = tables.version()
    assert now.read("staging_events").where(F.col("userId").isin([int(u) for u in users])).isEmpty()
    kept = same_star(now.read, now.read("staging_events"), now.read("staging_songs"))
    old = {r[0]: tuple(r)[1:] for r in before.read("ft_songplays").collect()}
    assert kept.items() <= old.items() and len(kept) == counts["ft_songplays"][1] < len(old)
    again = {r.table_name: (r.n_before, r.n_after) for r in erase_cancelled_users(tables).collect()}
    assert again == {name: (n, n) for name, (_, n) in counts.items()}


def line(user, ts, song="Alpha", artist="Ann", **more):
    keys = {"userId": str(user), "ts": ts, "song": song, "artist": artist, "page": "NextSong", "firstName": "F", "lastName": "L", "gender": "F", "level": "free", "sessionId": 1}
    return json.dumps(keys | more)


CATALOGUE = [json.dumps({"song_id": f"S{k}", "title": t, "artist_id": f"A{k}", "artist_name": a, "year": 0}) for k, (t, a) in enumerate([("Alpha", "Ann"), ("Beta", "Bo"), ("Beta", "Bo")])]


def test_corrected_files_replace_what_they_brought(spark, monkeypatch):
    monkeypatch.setattr("tunestar.warehouse.corrections.COMPACT_AFTER", 3)
    assert COMPACT_AFTER > 3
    wh = CorrectableWarehouse(spark, folder("wh"))
    songs = spark.createDataFrame([(f"s{i}", b) for i, b in enumerate([*CATALOGUE, "{"])], "path string, body string")
    wh.load_catalogue(songs, folder("bad"))
    rng = random.Random(4)
    held, plays, ever = {}, {}, {}
    for k in range(7):
        delivery = {}
        for path in rng.sample("abcde", rng.randrange(1, 5)):
            lines = [line(rng.randrange(4), 1543536000000 + rng.randrange(6), *rng.choice([("Alpha", "Ann"), ("Beta", "Bo"), ("No", "No")]), level=rng.choice(["free", "paid"])) for _ in range(rng.randrange(9))]
            # A redelivered file mostly holds the lines it had.
            delivery[path] = rng.sample(held.get(path, []), len(held.get(path, [])) // 2) + lines + rng.choice([[], ["{broken"], [""]])
        delivery = {p: lines or [""] for p, lines in delivery.items()}
        held |= delivery
        wh.deliver(spark.createDataFrame([(p, n, t) for p, lines in delivery.items() for n, t in enumerate(lines, 1)], "path string, line_no int, line string"))
        everything = spark.createDataFrame([(p, n, t) for p, lines in held.items() for n, t in enumerate(lines, 1)], "path string, line_no int, line string")
        assert_same_bag(spark_rows(wh.read("staging_events")), spark_rows(J.load_staging_events(everything)), f"staging after {k}")
        assert wh.read("rejected_lines").count() == sum(t == "{broken" for lines in held.values() for t in lines)
        now = same_star(wh.read, J.load_staging_events(everything), J.load_staging_songs(songs), f"after {k}")
        ids = {row: i for i, row in plays.items()}
        assert all(ids.get(row, i) == i for i, row in now.items())
        # An id that has gone never comes back for another play.
        assert all(ever.setdefault(i, row) == row for i, row in now.items())
        plays = now


def test_failed_load_changes_nothing(spark):
    wh = PublishedWarehouse(spark, folder("wh"))
    songs = spark.createDataFrame([(f"s{i}", b) for i, b in enumerate(CATALOGUE)], "path string, body string")

    def load(*lines):
        return wh.load(spark.createDataFrame([("p", n, t) for n, t in enumerate(lines)], "path string, line_no int, line string"), songs, folder("bad"))

    nameless = line(9, 1543536000009, firstName=None)
    first = load(nameless)
    assert not first.published and first.version == -1 and {r.n_rows for r in wh.row_counts().collect()} == {0}
    assert load(line(1, 1543536000000), line(2, 1543536000001), "{").published
    old = {tuple(r)[1:]: r[0] for r in wh.tables.version().read("ft_songplays").collect()}
    failed = load(line(1, 1543536000000), nameless)
    assert not failed.published and "first_name" in failed.reason
    assert wh.row_counts().where("table_name = 'staging_events'").first().n_rows == 2
    assert load(line(2, 1543536000001), line(3, 1543536000002, "Beta", "Bo")).published
    new = {tuple(r)[1:]: r[0] for r in wh.tables.version().read("ft_songplays").collect()}
    shared = old.keys() & new.keys()
    assert len(shared) == 1 and all(old[r] == new[r] for r in shared) and len(set(new.values())) == len(new) == 3


def test_kept_ids_need_one_look_at_the_old_songplays(spark):
    schema = "start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, session_id int, location string, user_agent string"
    plays = [(None, user, "free", None if user == 2 else "S", "A", 1, None, "agent") for user in range(5)]
    read = spark.sparkContext.accumulator(0)
    old = spark.sparkContext.parallelize([(70 + p[1], *p) for p in plays[1:4]], 2).map(lambda row: (read.add(1), row)[1])
    rows = with_kept_ids(spark.createDataFrame(plays, schema), spark.createDataFrame(old, f"songplay_id long, {schema}"), 100)
    assert sorted((r.user_id, r.songplay_id) for r in rows.collect()) == [(0, 100), (1, 71), (2, 72), (3, 73), (4, 101)]
    assert read.value == 3


@pytest.mark.parametrize("kind", ["published"])
def test_only_rejected_lines_are_stored_as_text_again(spark, kind):
    lines = spark.createDataFrame([("a.json", 1, line(1, 1000)), ("a.json", 2, "{"), ("a.json", 3, " ")], "path string, line_no long, line string")
    songs = spark.createDataFrame([(str(k), body) for k, body in enumerate(CATALOGUE)], "path string, body string")
    stored = f"{shared_root(spark)}/tunestar/parsed-*/_status=*/*.parquet"
    before = set(glob(stored))
    if kind == "published":
        assert PublishedWarehouse(spark, folder("wh")).load(lines, songs, folder("q")).published
    else:
        wh = CorrectableWarehouse(spark, folder("wh"))
        wh.load_catalogue(songs, folder("q"))
        wh.deliver(lines)
    files = [f for f in set(glob(stored)) - before if "line" in spark.read.parquet(f).columns]
    assert [r.line for r in spark.read.parquet(*files).orderBy(F.col("line").asc_nulls_first()).collect()] == [None, "{"]


def test_accepted_lines_are_parsed_into_the_staging_table(spark):
    # A made-up delivery with a broken and a blank line.
    lines = spark.createDataFrame([("a.json", 1, line(1, 1000)), ("a.json", 2, "{"), ("a.json", 3, " ")], "path string, line_no long, line string")
    wh = CorrectableWarehouse(spark, folder("wh"))
    wh.load_catalogue(spark.createDataFrame([(str(k), body) for k, body in enumerate(CATALOGUE)], "path string, body string"), folder("q"))
    wh.deliver(lines)
    stored = [unquote(f).removeprefix("file:") for f in wh.tables.version().files["staging_events"]]
    assert stored == glob(f"{escape(wh.tables.root)}/staging_events/*/_status=accepted/*.parquet")
    assert [r.line for r in spark.read.parquet(*stored).collect()] == [None]
    assert_same_bag(spark_rows(wh.read("staging_events")), spark_rows(J.load_staging_events(lines)))
    assert [(r.line_no, r.line) for r in wh.read("rejected_lines").collect()] == [(2, "{")]


def test_a_delivery_reads_its_lines_once(spark):
    wh = CorrectableWarehouse(spark, folder("wh"))
    wh.load_catalogue(spark.createDataFrame([(str(k), body) for k, body in enumerate(CATALOGUE)], "path string, body string"), folder("q"))
    read = spark.sparkContext.accumulator(0)

    def deliver(*lines):
        given = spark.sparkContext.parallelize(lines, 2).map(lambda row: (read.add(1), row)[1])
        wh.deliver(spark.createDataFrame(given, "path string, line_no int, line string"))

    deliver(("a.json", 1, line(1, 1000)), ("a.json", 2, line(2, 2000)), ("b.json", 1, line(3, 3000)))
    assert read.value == 3
    # A file that now holds blank lines only is withdrawn, and one without any line is not delivered.
    deliver(("a.json", 1, " "))
    assert read.value == 4
    assert [r.userId for r in wh.read("staging_events").collect()] == [3] == [r.user_id for r in wh.read("ft_songplays").collect()]
    deliver()
    assert [r.userId for r in wh.read("staging_events").collect()] == [3] == [r.user_id for r in wh.read("dm_users").collect()]


def test_only_new_files_are_read(spark):
    landing, loader = folder("log_data"), IncrementalLogLoader(spark, folder("state"))
    os.makedirs(landing)

    def land(name, *lines):
        with open(os.path.join(landing, name), "w") as file:
            file.write("\n".join(lines) + "\n")

    land("1.json", line(1, 1543536000000), "{")
    land("2.json", line(2, 1543536000000), line(2, 1543536000001))
    assert loader.run_landed(landing) == 2 and loader.run_landed(landing) == 0
    # An old file that would now give other rows shows that it is not read again.
    land("1.json", *[line(1, 1543536000000)] * 5)
    land("3.json", line(3, 1543536000000))
    assert loader.run_landed(landing) == 1
    assert sorted(tuple(r) for r in loader.loaded_files().collect()) == [("log_data/1.json", 1, 1), ("log_data/2.json", 2, 0), ("log_data/3.json", 1, 0)]
    assert sorted(r.userId for r in loader.staging_events().collect()) == [1, 2, 2, 3]


def test_track_ids_go_by_majority(spark):
    columns = "page string, song string, artist string, track_id string"
    votes = [("A", "X", "T2")] * 2 + [("A", "X", "T1")] * 2 + [("A", "X", "T0"), ("a", "X", "T9"), ("B", None, "T3"), ("C", "X", None)]
    ids = track_ids.learn_track_ids(spark.createDataFrame([("NextSong", *v) for v in votes] + [("Home", "D", "X", "T4")], columns))
    played = [("NextSong", "A", "X"), ("NextSong", "A", "X"), ("NextSong", "C", "X"), ("Home", "A", "X"), ("NextSong", "B", None), ("NextSong", "a", "X")]
    path = folder("filled")
    report = track_ids.backfill_track_ids(spark.createDataFrame(played, "page string, song string, artist string"), ids, path)
    assert sorted(map(tuple, report.collect())) == [("A", "X", 2, "T1", 3), ("C", "X", 1, None, 0), ("a", "X", 1, "T9", 1)]
    assert sorted(str(r.track_id) for r in spark.read.parquet(path).collect()) == ["None", "None", "None", "T1", "T1", "T9"]
