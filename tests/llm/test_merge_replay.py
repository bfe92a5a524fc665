"""Byte-level BPE against the tiktoken library, and back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.conftest import prose
from tunestar.llm import merge_replay
from tunestar.llm.tokens import PATTERN

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no folder with the vocabulary")


def by_tiktoken(ranks, texts):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [np.array(encoding.encode_ordinary(t), "<u4").tobytes() for t in texts]


def scrambled(letters, seed, n, longest):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(longest))) for _ in range(n)]


TEXTS = ["", " ", "a", "it's  12\n\n 3a\tb ", "é 　 ü <|endoftext|>", "a" * 999, "the" * 500, " " * 3000, prose(1, 2000)]


@pytest.mark.parametrize("limit", [1 << 19, 50])
def test_ids_are_those_of_tiktoken(monkeypatch, limit):
    monkeypatch.setattr(merge_replay, "DISTINCT", limit)
    monkeypatch.setattr(merge_replay, "STRETCH", limit)
    vocabulary = merge_replay.Vocabulary.read(RANKS)
    texts = TEXTS + scrambled("aabeinrst hT '\n\té1", 3, 3000, 60) + scrambled("aeinrsthoulcd", 4, 1000, 100)
    assert merge_replay.encode_texts(texts, vocabulary) == by_tiktoken(vocabulary.ranks, texts)


def test_merges_of_lower_rank_that_appear_late_come_first():
    # "ab" has a higher rank than "abc", which it is half of.
    ranks = {bytes([b]): b for b in range(256)} | {b"cd": 256, b"abc": 257, b"bcd": 258, b"ab": 259, b"cc": 260, b"abab": 261, b"ca": 262}
    texts = scrambled("abcd", 5, 3000, 12)
    assert merge_replay.encode_texts(texts, merge_replay.Vocabulary(ranks)) == by_tiktoken(ranks, texts)


def test_tables_come_back_as_they_were(documents):
    texts = [None, *TEXTS, *TEXTS]
    docs = documents(texts, [None, 3, *range(len(texts) - 2)])
    rows = merge_replay.decode(merge_replay.encode(docs, RANKS), RANKS).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, bytes(r.decoded).decode()) for r in rows], key=key) == sorted([(d.doc_id, d.text or "") for d in docs.collect()], key=key)
    assert merge_replay.encode(documents([]), RANKS).collect() == []
