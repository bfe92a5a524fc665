"""Removal of long word passages that repeat anywhere in a corpus.

A passage window is `width` consecutive words of one document.  Every word
covered by a window whose word sequence also starts somewhere else, in the same
document or another, is removed; windows are judged on the input texts.

Repeats are found by recompression.  In rounds, runs of one symbol and pairs of
neighbouring symbols get a new name, a hash of what they consist of, so a name
is the same wherever in the corpus it arises.  Which symbols form a pair depends
on the symbols alone, so equal passages are parsed alike except near their ends;
each symbol carries the span of words its existence depends on.  A window takes
as its name the smallest symbol that is settled inside the window, so equal
windows have equal names.  Windows meet by name and are verified there by a
64-bit hash of all their words, however many share the name.

Neighbouring windows share a name and travel as one run.  Runs that only repeat
windows of the same batch stay behind, so a passage held by a large part of the
corpus sends one run per batch.

A name can be a single frequent word.  Names that a sample of the texts shows to
be shared by many windows are divided by the windows' own hashes; equal windows
still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.hashed_text import STEP, mix, slices, window_hashes, word_hashes

ROUNDS = 2
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
FAR = 1 << 40
SAMPLED = 64  # one text in so many is read to find frequent names
MOST_WINDOWS = 4 << 20  # of one name in one task

RUNS = (
    "bucket int, sizes binary, docs binary, starts binary, windows binary, "
    "known_docs binary, known_firsts binary, known_lasts binary"
)


def name_symbols(words: np.ndarray, row: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after the given rounds, with the first and the last-plus-one word
    that each one's existence depends on.  `row` is the document of each word;
    symbols at a document's edge depend on what lies beyond it."""
    symbol, lo = words, np.arange(len(words))
    hi = lo + 1

    def neighbours(row, lo, hi):
        """Does a symbol follow in the same document, and what the one before
        and the one after depend on."""
        inner = row[1:] == row[:-1]
        before, after = np.full(len(row), -FAR), np.full(len(row), FAR)
        before[1:][inner] = lo[:-1][inner]
        after[:-1][inner] = hi[1:][inner]
        return inner, before, after

    for r in range(rounds):
        if not len(symbol):
            break
        inner, before, after = neighbours(row, lo, hi)
        head = np.ones(len(symbol), dtype=bool)
        head[1:] = ~inner | (symbol[1:] != symbol[:-1])
        first = np.flatnonzero(head)
        last = np.append(first[1:], len(symbol)) - 1
        count = (last - first + 1).astype(np.uint64)
        symbol = np.where(count > 1, mix(symbol[first] + count * STEP), symbol[first])
        lo, hi, row = np.minimum(lo[first], before[first]), np.maximum(hi[last], after[last]), row[first]

        inner, before, after = neighbours(row, lo, hi)
        left = mix(symbol + np.uint64(r + 1)) >> np.uint64(63) == 0
        paired = np.zeros(len(symbol), dtype=bool)  # with the next one
        paired[:-1] = inner & left[:-1] & ~left[1:]
        second = np.zeros(len(symbol), dtype=bool)
        second[1:] = paired[:-1]
        follow = np.append(symbol[1:], NONE)
        lo = np.where(left, lo, np.minimum(lo, before))
        hi = np.where(left, np.maximum(hi, after), hi)
        symbol = np.where(paired, mix(symbol * STEP + follow), symbol)
        symbol, lo, hi, row = symbol[~second], lo[~second], hi[~second], row[~second]
    return symbol, lo, hi


def window_names(words: np.ndarray, row: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """A name for every window start: its smallest settled symbol, or the
    window's own hash where no symbol is settled."""
    reach = width - width // 2  # words that a symbol may depend on
    symbol, lo, hi = name_symbols(words, row)
    usable = (lo >= 0) & (hi - lo <= reach)
    at = np.full(len(words), NONE)
    np.minimum.at(at, lo[usable], mix(symbol[usable]))
    span, covered = width - reach + 1, 1  # starts at which a settled symbol lies inside
    while covered < span:
        step = min(covered, span - covered)
        at[:-step] = np.minimum(at[:-step], at[step:])
        covered += step
    names = at[: len(windows)]
    return np.where(names == NONE, windows, names)


def stretches(first: np.ndarray, flagged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of flagged windows; `first` marks
    windows that continue nothing."""
    begin = flagged.copy()
    begin[1:] &= ~flagged[:-1] | first[1:]
    end = flagged.copy()
    end[:-1] &= ~flagged[1:] | first[1:]
    return np.flatnonzero(begin), np.flatnonzero(end)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and one representative of each key."""
    order = np.argsort(keys)
    ranked = keys[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    twice = ~fresh
    twice[:-1] |= ~fresh[1:]
    out, representative = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    out[order], representative[order] = twice, fresh
    return out, representative


def divided(names: np.ndarray, windows: np.ndarray, frequent: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The names, with each of the `frequent` ones (sorted) cut into its number of
    `pieces` by the windows' hashes."""
    if not len(frequent):
        return names
    at = np.minimum(np.searchsorted(frequent, names), len(frequent) - 1)
    return np.where(frequent[at] == names, mix(names + (windows % pieces[at] + np.uint64(1)) * STEP), names)


def _count_names(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches, "text"):
            words, begins = word_hashes(data, offsets)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
            windows = window_hashes(words, width)
            if not len(windows):
                continue
            real = row[: len(windows)] == row[width - 1 :]
            _, first = np.unique(windows[real], return_index=True)
            names, n = np.unique(window_names(words, row, windows, width)[real][first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], names=["name", "n"])

    return count


def frequent_names(docs: DataFrame, width: int, most: int, sampled: int) -> tuple[np.ndarray, np.ndarray]:
    """Names that more than `most` windows have, judged by one text in `sampled`,
    and into how many pieces to divide each."""
    sample = docs.where(F.pmod("key", F.lit(sampled)) == 0).select("text")
    counts = sample.mapInArrow(_count_names(width), "name long, n long").groupBy("name").agg((F.sum("n") * sampled).alias("n"))
    found = sorted((r.name % (1 << 64), 2 * r.n // most) for r in counts.where(F.col("n") > most).collect())
    return np.array([name for name, _ in found], np.uint64), np.array([n for _, n in found], np.uint64)


def _runs(width: int, buckets: int, frequent: np.ndarray, pieces: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            ids = rows.column("key").to_numpy(zero_copy_only=False)
            words, begins = word_hashes(data, offsets)
            row = np.repeat(np.arange(len(ids)), np.diff(begins))
            windows = window_hashes(words, width)
            if not len(windows):
                continue
            names = divided(window_names(words, row, windows, width), windows, frequent, pieces)
            real = np.flatnonzero(row[: len(windows)] == row[width - 1 :])
            if not len(real):
                continue
            windows, names, row = windows[real], names[real], row[real]
            start = real - begins[row]
            known, representative = repeated(windows)
            new_row = np.ones(len(row), dtype=bool)
            new_row[1:] = row[1:] != row[:-1]
            a, b = stretches(new_row, known)

            head = new_row.copy()
            head[1:] |= names[1:] != names[:-1]
            first = np.flatnonzero(head)
            size = np.diff(np.append(first, len(row)))
            needed = np.add.reduceat(representative.astype(np.int64), first) > 0
            first, size = first[needed], size[needed]
            bucket = (names[first] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, size, bucket = first[order], size[order], bucket[order]
            inside = np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            cut = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            cut_runs = np.append(cut, len(bucket))
            cut_windows = np.append(0, np.cumsum(size))[cut_runs]

            def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
                offset = (cuts * values.itemsize).astype(np.int32)
                return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offset), pa.py_buffer(values.tobytes())])

            def once(values: np.ndarray) -> pa.Array:
                return pa.array([values.tobytes()] + [b""] * (len(cut) - 1), pa.binary())

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[cut].astype(np.int32)),
                    binaries(size.astype(np.uint32), cut_runs),
                    binaries(ids[row[first]].astype(np.int64), cut_runs),
                    binaries(start[first].astype(np.uint32), cut_runs),
                    binaries(windows[inside], cut_windows),
                    once(ids[row[a]].astype(np.int64)),
                    once(start[a].astype(np.uint32)),
                    once(start[b].astype(np.uint32)),
                ],
                names=["bucket", "sizes", "docs", "starts", "windows", "known_docs", "known_firsts", "known_lasts"],
            )

    return send


def _verify(table: pa.Table) -> pa.Table:
    """Stretches of repeated window starts among the runs of one bucket."""

    def numbers(column: str, dtype) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=dtype)

    size = numbers("sizes", np.uint32).astype(np.int64)
    twice, _ = repeated(numbers("windows", np.uint64))
    begin = np.append(0, np.cumsum(size)[:-1]).astype(np.int64)
    head = np.zeros(len(twice), dtype=bool)
    head[begin] = True
    run = np.repeat(np.arange(len(size)), size)
    a, b = stretches(head, twice)
    docs, starts = numbers("docs", np.int64), numbers("starts", np.uint32).astype(np.int64)
    return pa.table(
        {
            "key": np.concatenate([docs[run[a]], numbers("known_docs", np.int64)]),
            "first": np.concatenate([starts[run[a]] + a - begin[run[a]], numbers("known_firsts", np.uint32)]).astype(np.int64),
            "last": np.concatenate([starts[run[b]] + b - begin[run[b]], numbers("known_lasts", np.uint32)]).astype(np.int64),
        }
    )


def repeated_stretches(docs: DataFrame, width: int, buckets: int | None = None) -> DataFrame:
    """key, first, last: stretches of window starts whose windows occur again.
    `docs` has key (a long that identifies a text) and text."""
    if buckets is None:
        buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent, pieces = frequent_names(docs, width, MOST_WINDOWS, SAMPLED)
    return (
        docs.select("key", "text")
        .mapInArrow(_runs(width, buckets, frequent, pieces), RUNS)
        .groupBy("bucket")
        .applyInArrow(_verify, "key long, first long, last long")
    )


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, n_words, n_removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()  # at ASCII white space
                total = len(words)
                kept, at = [], 0
                for span in sorted((s["first"], s["last"]) for s in spans.as_py() or []):
                    kept += words[at : max(at, span[0])]
                    at = max(at, span[1] + width)
                kept += words[at:]
                kept_texts.append(b" ".join(kept).decode())
                n_words.append(total)
                n_removed.append(total - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts, pa.string())],
                names=["id", "n_words", "n_removed", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: the id, n_words, n_removed and `kept`, the
    words that are left, joined by single blanks.

    Words are runs of anything but ASCII white space, compared as written.  NULL
    and empty texts have none; texts under `width` words lose nothing.  A
    repeated row repeats its own passages, so both lose them.  Other columns of
    `docs` are not read.
    """
    keyed = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(F.col(id_column), F.col(text_column)).alias("key")
    )
    spans = repeated_stretches(keyed, width).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    id_type = dict(docs.dtypes)[id_column]
    return (
        keyed.join(spans, "key", "left")
        .select("id", "text", "spans")
        .mapInArrow(_cut(width), f"id {id_type}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_column)
    )
