"""The classifier against labels that it never saw."""

from __future__ import annotations

import random
import zlib

import numpy as np

from tests.llm.conftest import prose
from tunestar.llm import quality_classifier


def test_held_out_accuracy(spark, documents):
    random.seed(4)
    texts, labels = [], []
    for k in range(400):
        good = k % 4 > 0
        text = prose(k, random.randrange(20, 200))
        texts.append(text if good else random.choice([text.upper(), text.replace(" ", "! "), "buy now " * 30]))
        labels.append((k, int(good)))
    table = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int")
    docs = documents([*texts, None, ""])
    trees = quality_classifier.train(docs, table)
    scores = {r.doc_id: r.score for r in quality_classifier.score_documents(docs, trees).collect()}
    unseen = [(k, good) for k, good in labels if zlib.crc32(str(k).encode()) % 5 == 0]
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == good for k, good in unseen]) > 0.97
    held = documents(["x"] * 50).select("doc_id", quality_classifier.held_out("doc_id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held)


def test_labels_of_one_kind_or_none(spark, documents):
    docs = documents(["some text", None])
    for rows, score in (([(0, 1), (1, 1)], 0.999), ([], 0.5)):
        trees = quality_classifier.train(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert all(abs(r.score - score) < 1e-6 for r in quality_classifier.score_documents(docs, trees).collect())
    assert quality_classifier.score_documents(documents([]), trees).collect() == []
