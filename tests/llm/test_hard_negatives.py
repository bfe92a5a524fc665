"""Hard negatives against comparing every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import hard_negatives as H


def expected(rows, every, scale):
    """The same by sorting all rows for each anchor."""
    usable = {
        (i, label, tuple(math.floor(scale * x) for x in v))
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for a, label, anchor in usable:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, other, v in usable if i != a)
        for score, p, other in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -s) for s, i, o in scored if o != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("size", ["one leaf", "many leaves"])
@pytest.mark.parametrize("kind", ["clustered", "many equal"])
def test_same_as_comparing_all(spark, monkeypatch, size, kind):
    if size == "many leaves":
        monkeypatch.setattr(H, "LEAF", 40)
        monkeypatch.setattr(H, "PACK", 16)
        monkeypatch.setattr(H, "SAMPLE", 300)
    rng = np.random.default_rng(3)
    if kind == "clustered":
        vectors = rng.normal(size=(6, 4))[rng.integers(0, 6, 700)] + rng.normal(size=(700, 4)) / 5
    else:
        vectors = np.concatenate([np.tile([1.0, 2.0, 0.5, 0.0], (350, 1)), rng.integers(-1, 3, (350, 4)) / 2])
    rows = [(i, v, int(label)) for i, v, label in zip(range(700), vectors.tolist(), rng.integers(0, 3, 700))]
    rows += [rows[5], (None, [1.0] * 4, 1), (700, None, 1), (710, [1.0, None, 1.0, 1.0], 1), (720, [float("nan")] * 4, 1), (730, [1.0] * 4, None), (740, [float("inf")] * 4, 2)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<float>, label int, anchor int, vector string")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = [tuple(r) for r in H.mine(table.repartition(3), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 10, 256)


def test_no_rows(spark):
    table = spark.createDataFrame([(0, [], 1), (10, [], 2), (3, [], 1)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in H.mine(table, F.lit(True)).orderBy("anchor_id").collect()] == [(0, 3, 1, 10, 0, 0), (3, 0, 1, 10, 0, 0)]
    assert H.mine(table.limit(0), F.lit(True)).collect() == []


def test_rings_rule_out_leaves():
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.normal(size=(8, 3)) * 50, 100, axis=0) + rng.normal(size=(800, 3))
    tree = H.Tree()
    tree.fit(rows)
    leaf = tree.place(rows)
    reached = {k for k, _ in tree.search(rows[:1], np.zeros(1), np.full(1, 5.0))}
    near = np.sqrt(((rows - rows[0]) ** 2).sum(1)) <= 5
    assert set(leaf[near]) <= reached and len(reached) < len(set(leaf)) / 2
