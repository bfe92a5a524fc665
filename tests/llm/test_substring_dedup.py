"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import prose
from tunestar.llm import substring_dedup


def expected(texts, width):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    rows = []
    for i, w in enumerate(words):
        gone = {i + k for i in range(len(w) - width + 1) if windows[tuple(w[i : i + width])] > 1 for k in range(width)}
        rows.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return rows


def texts():
    """Made-up texts with shared passages, also of exactly the window's width,
    periodic text and long runs of one word."""
    random.seed(3)
    passages = [prose(100 + k, n) for k, n in enumerate((34, 35, 36, 50, 120))]
    out = [None, "", "one", "a " * 34, "b " * 35, "c " * 36, "d " * 300, "e f " * 100, "g h i j k " * 30, prose(1, 35), prose(1, 35)]
    for k in range(40):
        parts = [prose(200 + 3 * k, random.randrange(60)), random.choice(passages), prose(201 + 3 * k, random.randrange(60)), random.choice(passages)]
        out.append(random.choice([" ", "\n", "\t "]).join(parts))
    return out


@pytest.mark.parametrize("width", [35, 8])
def test_every_repeated_window_is_removed(documents, width):
    result = substring_dedup.remove_repeats(documents(texts()), width)
    assert sorted(map(tuple, result.collect())) == expected(texts(), width)


def test_frequent_names_are_divided(spark, documents, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    monkeypatch.setattr(substring_dedup, "MOST_WINDOWS", 20)
    result = substring_dedup.remove_repeats(documents(texts()), 8)
    assert sorted(map(tuple, result.collect())) == expected(texts(), 8)

    # One word in eight is the same, so it names many windows.
    random.seed(7)
    rows = [(k, " ".join(random.choice([f"w{random.random()}"] * 7 + ["the"]) for _ in range(400))) for k in range(50)]
    docs = spark.createDataFrame(rows, "key long, text string")

    def largest(most):
        runs = substring_dedup._runs(35, 64, *substring_dedup.frequent_names(docs, 35, most, 1))
        sent = runs(iter([pa.record_batch({"key": [k for k, _ in rows], "text": [t for _, t in rows]})]))
        return max(len(w.as_py()) // 8 for batch in sent for w in batch.column("windows"))

    whole = largest(1 << 40)
    assert largest(whole // 8) < whole / 2


def test_windows_that_share_a_name_are_told_apart():
    """200,000 different windows in one bucket, half of whose words are the same."""
    rng = np.random.default_rng(5)
    words = np.where(rng.random((500, 434)) < 0.5, 0, rng.integers(1, 2000, (500, 434)))
    rows = pa.record_batch({"key": np.arange(500), "text": [" ".join(f"w{k}" for k in row) for row in words]})
    none = np.array([], np.uint64)
    sent = pa.Table.from_batches(list(substring_dedup._runs(35, 1, none, none)(iter([rows]))))
    assert substring_dedup._verify(sent).num_rows == 0


def test_equal_windows_have_equal_names():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 50, 400).astype(np.uint64)
    a = np.concatenate([rng.integers(0, 50, 77).astype(np.uint64), passage, rng.integers(0, 50, 20).astype(np.uint64)])
    names = [
        substring_dedup.window_names(w, np.zeros(len(w), int), substring_dedup.window_hashes(w, 35), 35) for w in (a, passage)
    ]
    assert (names[0][77 : 77 + 366] == names[1]).all()


def test_repeated_rows_and_empty_table(documents):
    text = prose(1, 40)
    rows = substring_dedup.remove_repeats(documents([text, text, prose(2, 40)], [1, 1, None])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("1", 40), ("1", 40), ("None", 0)]
    assert substring_dedup.remove_repeats(documents([])).collect() == []
