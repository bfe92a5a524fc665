"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.conftest import prose
from tunestar.llm import jaccard_join


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def expected(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def near_copies(count, words, seed):
    """Texts that share most words with their neighbours, fewer with others."""
    random.seed(seed)
    base = prose(seed, words).split()
    texts = []
    for _ in range(count):
        base[random.randrange(words)] = f"edit{random.random()}"
        texts.append(" ".join(base))
    return texts


ODD = [None, "", " \n ", "one two", "ONE  two", "one two three", "a " * 200, "a " * 90, "é è " * 30, "x" * 5000]


@pytest.mark.parametrize("tile", [2, 512])
def test_groups_match_all_pairs(spark, documents, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join.linked, "__defaults__", (tile,))
    texts = ODD + near_copies(30, 120, 1) + near_copies(12, 40, 2) + [prose(3, 60)] * 4 + [prose(k, 50) for k in range(4, 12)]
    random.Random(5).shuffle(texts)
    result = jaccard_join.near_duplicates(documents(texts))
    assert sorted(map(tuple, result.collect())) == expected(texts)


def test_threshold_is_met_exactly(documents):
    # 7 shingles against 6 of them and none else, then 4 of 7 and 3 others.
    words = [f"w{i}" for i in range(11)]
    texts = [" ".join(words), " ".join(words[:10]), " ".join(words[:8] + ["x", "y", "z"])]
    assert sorted(map(tuple, jaccard_join.near_duplicates(documents(texts)).collect())) == expected(texts)


def test_one_row_of_each_group_stays(documents):
    texts = [prose(1, 80), prose(1, 80) + " more", prose(2, 80), prose(2, 80), None, None]
    docs = documents(texts, [3, 1, 2, 2, 5, None])
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 2), (False, 5), (True, None)]


def test_sets_that_share_inside_a_batch_are_spread_over_buckets():
    texts = [prose(k // 2, 100) + f" end{k}" for k in range(400)]
    sent = list(jaccard_join._sample(5, 75, 16)(iter([pa.record_batch({"text": texts})])))
    known = [len(k.as_py()) for batch in sent for k in batch.column("known")]
    assert len(known) == 16 and max(known) < sum(known) / 4
    counts = [jaccard_join._count_shared(pa.Table.from_batches([batch.slice(i, 1)])) for batch in sent for i in range(batch.num_rows)]
    assert sum(len(c) for c in counts) == 400


def test_empty_table(documents):
    assert jaccard_join.near_duplicates(documents([])).collect() == []
    assert jaccard_join.without_near_duplicates(documents([])).collect() == []
