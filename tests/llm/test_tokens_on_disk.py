"""Packing and training order as exact round trips of the documents' token ids."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tunestar.llm import packing, training_order
from tunestar.llm.tokens import Encoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the tokenizer")

TEXTS = [None, "", "a", " a  b\n c \n d  ", "a\n \nb", "x  ", "\n ", "it's 12 3a\t b", "é 　 ü <|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "x" * 20000, *(prose(k, 7 * k) for k in range(1, 60)), prose(99, 3000)]


@pytest.fixture(scope="module")
def ids():
    """The ids by the `tokenizers` library itself, each text's with 0 after them."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in TEXTS]


def test_ids_are_those_of_the_tokenizers_library(ids):
    assert [x + bytes(4) for x in Encoder(TOKENIZER).encode([t or "" for t in TEXTS])] == [i.tobytes() for i in ids]


def test_every_id_is_packed_once(documents, ids):
    rows = packing.pack(documents(TEXTS), TOKENIZER, capacity=256).collect()
    reached, fill = dict.fromkeys(range(len(TEXTS)), 0), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == reached[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        reached[r.doc_id] += r.length
    assert reached == {i: len(x) for i, x in enumerate(ids)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256
    assert sum(fill.values()) > 0.93 * 256 * len(fill)
    assert packing.pack(documents([]), TOKENIZER).collect() == []


def test_repeated_rows_are_packed_separately(documents):
    rows = packing.pack(documents(["a b c"] * 40, [1] * 20 + [None] * 20), TOKENIZER, capacity=16).collect()
    assert len(rows) == 40 and len({(r.sequence_id, r.offset) for r in rows}) == 40


def test_plan_places_every_rest_once():
    histogram = {8: 1000, 120: 3, 128: 77, 400: 50, 1016: 9, 1024: 20}
    taken, load = dict.fromkeys(histogram, 0), {}
    for size, first, ranks, sequence, each in packing.plan(histogram, 1024):
        assert first == taken[size]
        taken[size] += ranks
        for k in range(ranks):
            load[sequence + k // each] = load.get(sequence + k // each, 0) + size
    assert taken == histogram and max(load.values()) <= 1024
    assert len(load) <= 1.03 * sum(s * n for s, n in histogram.items()) / 1024 + 1


@pytest.mark.parametrize("total", [1, 2, 3, 64, 65, 1000])
def test_slots_are_a_permutation(total):
    slots = training_order.permuted(np.arange(total), total, key=7)
    assert sorted(slots) == list(range(total))
    assert (training_order.permuted(slots, total, key=7, back=True) == np.arange(total)).all()
    if total == 1000:
        assert (slots != training_order.permuted(np.arange(total), total, key=8)).mean() > 0.9


def test_shards_hold_all_ids_in_order(spark, documents, ids):
    path = os.path.join(tempfile.mkdtemp(prefix="order-"), "shards")
    docs = documents(TEXTS).repartition(3)
    docs.write.parquet(path + "-docs")
    docs = spark.read.parquet(path + "-docs")
    layout = training_order.write_in_order(docs, path, TOKENIZER, key=5, length=64, per_shard=16)
    rows = {r.slot: r for r in training_order.read_in_order(spark, path, layout).collect()}
    assert sorted(rows) == list(range(layout.sequences))
    slots = training_order.permuted(np.arange(layout.sequences), layout.sequences, key=5)
    stream = np.concatenate([np.frombuffer(rows[int(s)].ids, "<u2") for s in slots])
    order = [r.doc_id for r in docs.collect()]
    written = np.concatenate([ids[i] for i in order])
    assert (stream[: len(written)] == written).all() and not stream[len(written) :].any()
    for sequence, slot in enumerate(slots):
        row = rows[int(slot)]
        assert row.sequence == sequence
        assert ids[row.doc_id][row.start] == np.frombuffer(row.ids, "<u2")[0]
    resumed = training_order.read_in_order(spark, path, layout, first_slot=layout.sequences - 5)
    assert sorted(r.slot for r in resumed.collect()) == list(range(layout.sequences - 5, layout.sequences))


def test_empty_table_writes_no_shard(spark, documents):
    path = os.path.join(tempfile.mkdtemp(prefix="order-"), "shards")
    layout = training_order.write_in_order(documents([]), path, TOKENIZER, key=5)
    assert layout.sequences == 0
    assert training_order.read_in_order(spark, path, layout).collect() == []
