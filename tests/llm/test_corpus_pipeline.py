"""The whole pipeline over a few documents that the test builds."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from tunestar.llm import jobs

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder with the tokenizer")


def test_each_stage_has_its_effect(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    question = prose(50, 30)
    # The credential is made up for the test.
    texts = {
        1: prose(1, 100), 2: prose(1, 100) + " more", 3: "too short", 4: prose(4, 60) + " " + question, 5: prose(5, 90) + " secret=0123456789abcdef0", 6: None, 7: prose(7, 2000),
    }
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 4, 5, 7], [1, 4, 5, 7], [1, 5, 7], [1, 5, 7]]
    assert docs.where("doc_id = 5").first().text == prose(5, 90) + " [secret]"
    packed = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg({"length": "sum"}).collect()
    assert {r.doc_id for r in packed} == {1, 5, 7} and jobs.default_tokenizer().endswith(".json")
