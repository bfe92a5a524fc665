"""The custom operators against brute-force versions on random rows with
ties, one hot key and many slice boundaries (small slices)."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from tunestar.operators.ordered import gap_sessions, neighbour, running_sum
from tunestar.operators.topk import top_k_per_group

BASE = datetime.datetime(2019, 1, 1)


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if rnd.random() < 0.5 else rnd.randint(1, 6)  # key 7 is hot
        ts = BASE + datetime.timedelta(seconds=rnd.choice([rnd.randint(0, 20_000), 3600, 7200]))  # repeated times
        rows.append((key, ts, rnd.randint(0, 3), i))
    return rows


def test_neighbour_matches_sorted_scan(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v int, id int")
        got = {r.id: (r.p.id if r.p else None) for r in neighbour(df, ["k"], ["ts", "id"], ["id"], "p", "previous", slice_seconds=300).collect()}
        nxt = {r.id: (r.n.id if r.n else None) for r in neighbour(df, ["k"], ["ts", "id"], ["id"], "n", "next", slice_seconds=300).collect()}
        by_key = {}
        for k, ts, v, i in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
            by_key.setdefault(k, []).append(i)
        for ids in by_key.values():
            for a, b in zip([None] + ids, ids):
                assert got[b] == a
            for a, b in zip(ids, ids[1:] + [None]):
                assert nxt[a] == b


def test_running_sum_matches_cumulative_sum(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v int, id int")
    got = {r.id: r.s for r in running_sum(df, ["k"], ["ts", "id"], F.col("v"), "s", slice_seconds=120).collect()}
    totals = {}
    for k, ts, v, i in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        totals[k] = totals.get(k, 0) + v
        assert got[i] == totals[k]


def test_sessionize_matches_gap_rule(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v int, id int")
    sessions, last = [], {}
    for k, ts, _, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        if k not in last or (ts - last[k][3]).total_seconds() > 600:
            last[k] = [k, last[k][1] + 1 if k in last else 1, ts, ts, 0]
            sessions.append(last[k])
        last[k][3] = ts
        last[k][4] += 1
    for _ in range(3):
        # Equal timestamps, also as a user's first rows, arrive in any order.
        shuffled = df.orderBy(F.rand())
        got = gap_sessions(shuffled, "k", "ts", 600, slice_seconds=180).select("k", "session_no", "session_start", "session_end", "n")
        assert sorted(map(tuple, got.collect())) == [tuple(s) for s in sorted(sessions)]


def test_running_sum_gives_ties_one_sum(spark):
    df = spark.createDataFrame([(1, BASE, 1)] * 3, "k int, ts timestamp_ntz, v int")
    assert [r.s for r in running_sum(df, ["k"], ["ts"], F.col("v"), "s").collect()] == [3, 3, 3]


def test_top_k_per_group_matches_full_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), f"s{rnd.randint(0, 40)}", rnd.randint(0, 9)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, s string, n int").distinct()
    got = sorted(
        (r.g, r.rank, r.s, r.n)
        for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("s")], 3, ["s"], buckets=4).collect()
    )
    expected = []
    for g in sorted({r[0] for r in set(rows)}):
        ordered = sorted({r for r in set(rows) if r[0] == g}, key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, i + 1, s, n) for i, (_, s, n) in enumerate(ordered)]
    assert got == sorted(expected)
