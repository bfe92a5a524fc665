"""Packing of documents into fixed-length token sequences with little padding.

Documents are cut into full sequences and a rest.  Which rests share a sequence
is a cutting-stock problem over the histogram of their lengths: a pattern says
how many rests of each length class fill one sequence, and a linear program
chooses how often to use each pattern.  Patterns are generated as needed: the
program's prices say what a rest of each class is worth, and a knapsack over
the sequence length finds the pattern that is worth most.  Whole uses of the
patterns are kept, what rounding leaves over is filled by subset sums, and each
class's rests, ranked across the cluster, take the places of their class in
turn.  Only the histogram, of bounded size, reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.stored import stored
from tunestar.llm.tokens import encoder

CLASS = 8  # lengths are rounded up to a multiple of this when patterns are made
GAP = 0.004  # the linear program ends this close to a bound


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The worth and the counts of the pattern within `capacity` worth most
    (an unbounded knapsack by dynamic programming)."""
    worth = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        worth[room], last[room] = worth[room - 1], -1
        if fitting:
            options = worth[room - sizes[:fitting]] + prices[:fitting]
            i = int(np.argmax(options))
            if options[i] > worth[room]:
                worth[room], last[room] = options[i], i
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return float(worth[capacity]), counts


def generate_columns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one column each) and how often to use each, by column
    generation with a revised simplex method."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    uses = inverse @ demand
    full = demand @ sizes / capacity  # sequences without any padding
    while uses.sum() > (1 + GAP) * full:
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(sizes, prices, capacity)
        if worth <= 1 + GAP:  # the optimum is at least uses.sum() / worth
            break
        change = inverse @ pattern
        grows = change > 1e-9
        ratio = np.full(len(sizes), np.inf)
        ratio[grows] = uses[grows] / change[grows]
        leaves = int(np.argmin(ratio))
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        uses = np.maximum(uses - ratio[leaves] * change, 0)
        uses[leaves] = ratio[leaves]
    return patterns, uses


def fill_rest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns for what is left over: the largest rest, then the subset of the
    others that fills the sequence best."""
    left, out = left.copy(), []
    while left.any():
        pattern = np.zeros(len(sizes), np.int64)
        i = int(np.flatnonzero(left)[-1])
        pattern[i] += 1
        left[i] -= 1
        room = int(capacity - sizes[i])
        reached, steps = 1, []
        for j in np.flatnonzero(left)[::-1]:
            for _ in range(min(int(left[j]), room // int(sizes[j]))):
                steps.append((int(j), reached))
                reached |= reached << int(sizes[j]) & ((1 << (room + 1)) - 1)
        total = reached.bit_length() - 1
        for j, before in reversed(steps):
            if not before >> total & 1:
                pattern[j] += 1
                left[j] -= 1
                total -= int(sizes[j])
        out.append(pattern)
    return out


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """For each length class, which ranks go where: rows of class, first rank,
    ranks after it, first sequence and rests of the class per sequence."""
    classes = sorted(histogram)
    unit = int(np.gcd.reduce(np.array([capacity, *classes], np.int64)))
    sizes, capacity = np.array(classes, np.int64) // unit, capacity // unit
    demand = np.array([histogram[c] for c in classes], np.int64)
    if not len(sizes):
        return []
    patterns, uses = generate_columns(sizes, demand.astype(float), capacity)
    left, chosen = demand.copy(), []
    for k in np.argsort(-uses):
        pattern = np.rint(patterns[:, k]).astype(np.int64)
        held = pattern > 0
        times = min(int(uses[k] + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            chosen.append((pattern, times))
            left -= times * pattern
    chosen += [(pattern, 1) for pattern in fill_rest(sizes, left, capacity)]
    rows, taken, sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, times in chosen:
        for i in np.flatnonzero(pattern):
            rows.append((classes[i], int(taken[i]), int(times * pattern[i]), sequence, int(pattern[i])))
            taken[i] += times * pattern[i]
        sequence += times
    return rows


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                encoded = encoder(tokenizer).encode([t or "" for t in part.column("text").to_pylist()])
                row, start, length, crc, total = [], [], [], [], []
                for i, ids in enumerate(encoded):
                    ids += end
                    for a in range(0, len(ids), 4 * capacity):
                        piece = ids[a : a + 4 * capacity]
                        row.append(i)
                        start.append(a // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return pieces


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens: every document's ids and
    `end_id`, cut at multiples of `capacity`."""
    id_type = dict(docs.dtypes)["doc_id"]
    return (
        docs.select(F.col("doc_id").alias("id"), "text")
        .mapInArrow(_pieces(tokenizer, end_id, capacity), f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")
        .withColumnRenamed("id", "doc_id")
    )


def ranked(pieces: DataFrame, by: str) -> DataFrame:
    """`pieces` with `rank`, counting from 0 within each value of `by`.

    A value's rows are spread over many parts that count on their own; each part
    starts where the ones before it end.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(by, "part").count().select(by, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(by, "part").orderBy("doc_id", "start")) - 1
    numbered = spread.withColumn("inside", inside).join(starts, [by, "part"])
    return numbered.withColumn("rank", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: doc_id, start (the document's ids before
    it), length, ids_crc32, doc_tokens, sequence_id and offset.

    Every id of every document, with `end_id` after it, lies in exactly one
    piece; a sequence's pieces follow each other from offset 0.  NULL and empty
    texts are the single `end_id`.  Repeated rows are packed each on their own.
    `tokenizer` is the path of a `tokenizers` file that every executor can read.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    fitted = F.least(F.ceil(F.col("length") / CLASS) * CLASS, F.lit(capacity)).cast("long")
    classed = pieces.withColumn("class", fitted)
    histogram = {r["class"]: r["count"] for r in classed.groupBy("class").count().collect()}
    places = docs.sparkSession.createDataFrame(
        plan(histogram, capacity), "class long, first long, ranks long, sequence long, each long"
    )
    # At most a few rows per length class and pattern, whatever the input.
    placed = (
        ranked(classed, "class")
        .join(F.broadcast(places), "class")
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("ranks")))
        .withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )
