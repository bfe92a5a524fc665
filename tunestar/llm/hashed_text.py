"""Vectorised word hashing over Arrow text columns, for work inside tasks.

Words are maximal runs of anything but ASCII white space.  Every word, and every
sequence of words, gets a 64-bit hash that only depends on its bytes, so equal
text has equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

STEP = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 64  # bytes; longer words are hashed one at a time


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches so that `column` holds about `max_bytes` of text each
    (one row at least), and give each slice with its text bytes and row offsets.
    NULL texts are empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        if text.null_count:
            text = text.fill_null("")
        # The text bytes are used where they are; only the offsets are copied.
        width = np.int64 if pa.types.is_large_string(text.type) else np.int32
        offsets = np.frombuffer(text.buffers()[1], dtype=width)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and for each row the index of its first
    word (with the total as last entry)."""
    if lower:
        data = LOWER[data]
    n = len(data)
    solid = ~BLANK[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:n]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:n]
    start = np.flatnonzero(first)
    length = np.flatnonzero(last) + 1 - start

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((n + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(length.astype(np.uint64) * STEP)
    todo = np.arange(len(start))
    for k in range(0, LONG_WORD, 8):
        todo = todo[length[todo] > k] if k else todo
        if not len(todo):
            break
        left = np.minimum(length[todo] - k, 8).astype(np.uint64) * np.uint64(8)
        piece = eight[start[todo] + k] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left))
        hashes[todo] = mix(hashes[todo] ^ piece) + STEP
    for i in np.flatnonzero(length > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i] : start[i] + length[i]].tobytes())
    return hashes, np.searchsorted(start, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of `words[i : i + width]` for every i at which that many follow."""
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total *= STEP
        total += words[k : k + n]
    return mix(total)
