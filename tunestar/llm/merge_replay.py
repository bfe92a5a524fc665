"""Byte-level BPE: texts to token ids and back.

A text is cut into words by the vocabulary's split pattern, and each word's bytes
are merged until no two neighbours form a token, the token of lowest rank first.
Words repeat, so a task reads many texts before it merges anything: their distinct
words lie side by side, and an index from each token to the places where its two
halves meet replays the merges in rank order over all of them at once.  A merge
looks at the places of its own token only, and updates only their neighbours.

NULL and empty texts have no ids.  A text of any length is cut into words stretch
by stretch.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tunestar.llm.tokens import PATTERN

STRETCH = 1 << 20  # characters of one text that are cut into words at a time
DISTINCT = 1 << 19  # distinct words merged together, give or take one stretch
WORDS = 1 << 24  # words of the texts that wait for them
NONE = np.int32(2**31 - 1)


class Vocabulary:
    """Token ids by bytes, and the merges that they allow."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        # Tokens that can be half of a token of lower rank than their own.
        self.early = set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
                    self.early.update(half for half in (a, b) if half > rank)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.makes = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a rank file: lines of a token's bytes in base64 and its id."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair of neighbours forms, or NONE.  -1 is no token."""
        pair = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.makes[at], NONE)


def merged(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All words' token ids one after the other, and the number of ids of each word.
    No word may be empty."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(length) - length
    n = int(length.sum())
    # One place per byte; place n stands for what lies beyond either end of a word.
    token = np.append(vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
    left, right = np.arange(-1, n, dtype=np.int32), np.arange(1, n + 2, dtype=np.int32)
    left[start] = n
    right[start + length - 1] = n
    word = np.repeat(np.arange(len(words), dtype=np.int32), length)
    makes = np.append(vocabulary.joined(token[:n], token[right[:n]]), NONE)

    places: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def index(at: np.ndarray) -> None:
        rank = makes[at]
        order = np.argsort(rank, kind="stable")
        rank, at = rank[order], at[order]
        edge = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        for r, a, b in zip(rank[[0, *edge]].tolist(), [0, *edge.tolist()], [*edge.tolist(), len(at)], strict=True):
            if r == NONE:
                break
            if r not in places:
                places[r] = []
                heappush(heap, r)
            places[r].append(at[a:b])

    if n:
        index(np.arange(n, dtype=np.int32))
    heapify(heap)
    while heap:
        rank = heappop(heap)
        found = places.pop(rank)
        a = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        a = a[makes[a] == rank]
        if len(a) > 1:
            if rank in vocabulary.early:
                # What this merge makes possible may have to come before the word's next one.
                first = np.append(True, word[a[1:]] != word[a[:-1]])
                if not first.all():
                    places[rank] = [a[~first]]
                    heappush(heap, rank)
                    a = a[first]
            elif (chained := right[a[:-1]] == a[1:]).any():
                # Of places that share a half, every second one merges, from the left.
                k = np.arange(len(a))
                head = np.maximum.accumulate(np.where(np.append(False, chained), 0, k))
                a = a[(k - head) % 2 == 0]
        if not len(a):
            continue
        b = right[a]
        after = right[b]
        token[a], token[b], makes[b] = rank, -1, NONE
        right[a] = after
        left[after] = a
        before = left[a]
        makes[a] = vocabulary.joined(token[a], token[after])
        makes[before] = vocabulary.joined(token[before], token[a])
        makes[n] = NONE
        index(np.concatenate([a, before]))
    alive = token[:n] >= 0
    return token[:n][alive], np.bincount(word[alive], minlength=len(words))


class Shard:
    """Texts that wait for their distinct words to be merged together."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self._clear()

    def _clear(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.texts: list[np.ndarray] = []
        self.size = 0

    @property
    def full(self) -> bool:
        return len(self.number) >= DISTINCT or self.size >= WORDS

    def _words(self, text: str) -> Iterator[list[str]]:
        at, size = 0, STRETCH
        while at < len(text):
            found = self.pattern.findall(text, at, at + size)
            if at + size < len(text):
                # What follows can change the last two words: 'r before e is cut after the '.
                if len(found) < 3:
                    size *= 2
                    continue
                del found[-2:]
            at += sum(map(len, found)) if at + size < len(text) else size
            yield found

    def add(self, text: str) -> None:
        parts = [np.fromiter(map(self.number.__getitem__, found), np.int32, len(found)) for found in self._words(text)]
        self.texts.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
        self.size += len(self.texts[-1])

    def encode(self) -> Iterator[bytes]:
        """The ids of the texts added since the last call, as little-endian
        unsigned 32-bit numbers."""
        words = [word.encode() for word in self.number]
        ids, count = merged(words, self.vocabulary)
        first = np.cumsum(count) - count
        # A word that is a token itself is never cut.
        whole = np.array([self.vocabulary.ranks.get(word, -1) for word in words], np.int32)
        alone = np.flatnonzero(whole >= 0)
        first[alone] = len(ids) + np.arange(len(alone))
        count[alone] = 1
        ids = np.append(ids, whole[alone]).astype("<u4")
        texts = self.texts
        self._clear()
        for text in texts:
            n = count[text]
            end = np.cumsum(n)
            yield ids[np.repeat(first[text] - end + n, n) + np.arange(end[-1] if len(end) else 0)].tobytes()


def encode_texts(texts: Iterable[str], vocabulary: Vocabulary) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit numbers."""
    shard, out = Shard(vocabulary), []
    for text in texts:
        shard.add(text)
        if shard.full:
            out.extend(shard.encode())
    return out + list(shard.encode())


@cache
def _vocabulary(path: str) -> Vocabulary:
    """One vocabulary per file and worker process."""
    return Vocabulary.read(path)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids: every text's token ids, little-endian unsigned 32-bit numbers.

    `vocabulary` is a rank file that every node holds.  Repeated rows stay.
    """
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(_vocabulary(vocabulary))
        waiting: list[pa.Array] = []

        def finish() -> Iterator[pa.RecordBatch]:
            encoded = shard.encode()
            for docs in waiting:
                ids = pa.array([next(encoded) for _ in range(len(docs))], pa.binary())
                yield pa.RecordBatch.from_arrays([docs, ids], names=["doc_id", "ids"])
            waiting.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for text in part.column("text"):
                    shard.add(text.as_py() or "")
                waiting.append(part.column("doc_id"))
                if shard.full:
                    yield from finish()
        yield from finish()

    return source.mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids, decoded: the bytes that each row's ids stand for.  An id that
    the vocabulary lacks fails the job."""
    source = encoded.select("doc_id", "ids")
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: spelt for spelt, rank in _vocabulary(vocabulary).ranks.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.frombuffer(i or b"", "<u4").tolist() for i in part.column("ids").to_pylist()]
                text = [b"".join(map(token.__getitem__, i)) for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.binary())], names=["doc_id", "ids", "decoded"])

    return source.mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
