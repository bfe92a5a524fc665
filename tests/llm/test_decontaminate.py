"""Benchmark overlap against a search of every phrase at every place."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.conftest import prose
from tunestar.llm import decontaminate

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

ITEMS = [
    (0, prose(1, 30)), (1, "short item"), (2, "One"), (3, None), (4, ""), (5, prose(2, 13)), (6, prose(1, 30)), (7, "ÀB c"), (None, prose(3, 20)),
]

TEXTS = [
    None, "", "...", prose(1, 30), "x " * 500 + prose(1, 30).upper(), prose(1, 12), prose(2, 13) + " and " + prose(2, 13),
    "a short, ITEM here", "none of it", "one one one", "Àb C", "àb c", prose(9, 50), "y " * 3000 + "short item",
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(texts, items, width=13):
    rows = []
    for i, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            for k in range(max(len(w) - width + 1, 1)):
                phrase = w[k : k + width]
                for at in range(len(doc) - len(phrase) + 1):
                    if phrase and doc[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        found |= {str(item)} if item is not None else set()
        rows.append((i, len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)))
    return rows


def close_places(texts, items, width=13):
    """Per text, the places of a phrase's rarest word with its second rarest less than `width` away."""
    docs = [words(t) for t in texts]
    held = Counter(w for doc in docs for w in doc)
    found = [set() for _ in docs]
    for _, item in items:
        w = words(item)
        for k in range(max(len(w) - width + 1, 1)):
            rarest = sorted(set(w[k : k + width]), key=lambda x: (held[x], x.encode()))[:2]
            for doc, places in zip(docs, found, strict=True):
                for at, word in enumerate(doc if rarest else []):
                    if word == rarest[0] and (len(rarest) == 1 or rarest[1] in doc[max(at - width + 1, 0) : at + width]):
                        places.add(at)
    return [len(places) for places in found]


def benchmark(spark, rows=ITEMS):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_overlap_matches_a_plain_search(spark, documents):
    texts = [*TEXTS, "item of a kind, short", "short " + "z " * 12 + "item", prose(1, 30).replace("w1x9 ", "other ")]
    result = decontaminate.benchmark_overlap(documents(texts), benchmark(spark))
    near = close_places(texts, ITEMS)
    assert near[-3:-1] == [1, 0] and near[-1] > 0
    assert sorted(map(tuple, result.collect())) == [(*row, n) for row, n in zip(expected(texts, ITEMS), near, strict=True)]


def test_repeated_rows_get_equal_results(spark, documents):
    result = decontaminate.benchmark_overlap(documents([TEXTS[3]] * 3, [5, 5, None]), benchmark(spark)).collect()
    assert len({tuple(r)[1:3] + tuple(r)[4:] for r in result}) == 1 and result[0].n_near > 0


def test_contaminated_documents_go(spark, documents):
    docs = documents(TEXTS)
    kept = decontaminate.without_contaminated(docs, benchmark(spark))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in expected(TEXTS, ITEMS) if not r[4]]


def test_empty_tables(spark, documents):
    assert decontaminate.benchmark_overlap(documents([]), benchmark(spark)).collect() == []
    nothing = decontaminate.benchmark_overlap(documents(["some text"]), benchmark(spark, []))
    assert [tuple(r) for r in nothing.collect()] == [(0, 2, 0, [], False, 0)]


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "b far a x b x".split()), (2, "a x x x x b".split()), (3, ["a"])], "key long, words array<string>")
    phrases = decontaminate.phrases(benchmark(spark, [(0, "a b")]), 13)

    def near(distance):
        return {(r.key, r.place) for r in decontaminate.proximity_matches(decontaminate.build_index(docs, phrases, distance)).collect()}

    # Both words have three places; the first in text order counts as the rarer one.
    assert near(2) == {(1, 2)}
    assert near(5) == {(1, 2), (2, 0)}
