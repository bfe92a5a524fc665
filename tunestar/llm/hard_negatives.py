"""Hard negatives for contrastive training: for an anchor and each of its nearest
rows of the same label, rows of other labels that score a little lower.

Scores are inner products of integer vectors.  One more component, which is zero in
anchors, gives all rows the same length; then a score is a distance, a window of
scores is a ring around the anchor, and a metric index can search it.

The index is a tree of hyperplane splits.  A node has several split points, and a row
belongs to the nearest.  Each split point keeps the range of its distances to the
rows below each of its siblings; a ring that misses one of these ranges rules that
sibling out.  The tree is fitted on at most `SAMPLE` rows and holds all of them, with
ranges over all of them.  Leaves are searched exactly, in tiles of rows and anchors,
so results are those of comparing every anchor with every row.

Only the first few of equal vectors with one label can be in a result, and anchors with
equal vectors and labels share one search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.stored import stored

SAMPLE = 1 << 14  # rows that split points and first bounds are taken from
LEAF = 256  # rows of the sample below which a part is not split again
WAYS = 8  # split points of a node
PACK = 512  # rows or anchors of a leaf in one tile
SLACK = 1e-3  # for rounding, in units of distance


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more component that brings their squared length to `square`."""
    rest = np.sqrt(np.maximum(square - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


@dataclass
class Tree:
    """Nodes with their split points, what lies below each of them (a node's number,
    or -1 - the leaf's), and the ranges of distances from point a to the rows below b."""

    points: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    low: dict[int, np.ndarray] = field(default_factory=dict)
    high: dict[int, np.ndarray] = field(default_factory=dict)
    leaves: int = 0

    def fit(self, sample: np.ndarray) -> int:
        """Add a subtree for these rows; returns what a parent calls it."""
        rng = np.random.default_rng(len(sample))
        if len(sample) > LEAF:
            # Split points far apart, out of a few candidates.
            some = sample[rng.choice(len(sample), 3 * WAYS, replace=False)]
            apart, chosen = distances(some, some), [0]
            while len(chosen) < WAYS:
                chosen.append(int(apart[chosen].min(axis=0).argmax()))
            points = some[chosen]
            nearest = distances(sample, points).argmin(axis=1)
            if len(np.unique(nearest)) > 1:
                node = len(self.points)
                self.points.append(points)
                self.below.append([])
                self.below[node] = [self.fit(sample[nearest == k]) for k in range(WAYS)]
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Each row's leaf; widens the ranges to take the rows in."""
        leaf = np.full(len(rows), -1 if not self.points else 0)
        todo = [0] if self.points else []
        for node in todo:
            here = np.flatnonzero(leaf == node) if node else np.arange(len(rows))
            if not len(here):
                continue
            apart = distances(rows[here], self.points[node])
            nearest = apart.argmin(axis=1)
            low = self.low.setdefault(node, np.full((WAYS, WAYS), np.inf))
            high = self.high.setdefault(node, np.full((WAYS, WAYS), -np.inf))
            for b in np.unique(nearest):
                low[:, b] = np.minimum(low[:, b], apart[nearest == b].min(axis=0))
                high[:, b] = np.maximum(high[:, b], apart[nearest == b].max(axis=0))
            leaf[here] = np.array(self.below[node])[nearest]
            todo += [b for b in self.below[node] if b > 0]
        return -1 - leaf

    def search(self, centres: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that the rings around some centres may reach, with those centres."""
        if not self.points:
            yield 0, np.arange(len(centres))
            return
        todo = [(0, np.arange(len(centres)))]
        for node, here in todo:
            if node not in self.low:
                continue
            apart = distances(centres[here], self.points[node])[:, :, None]
            far, near = outer[here, None, None] + SLACK, inner[here, None, None] - SLACK
            low, high = self.low[node], self.high[node]
            reached = ((apart - far <= high) & (apart + far >= low) & (apart + high >= near)).all(axis=1)
            for b, child in enumerate(self.below[node]):
                some = here[reached[:, b]]
                if len(some) and child >= 0:
                    todo.append((child, some))
                elif len(some):
                    yield -1 - child, some


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled with zeros to `width`."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(size), width))
    out[np.arange(width)[None, :] < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Index:
    """A fitted tree with the sample, which gives each search a first bound."""

    tree: Tree
    width: int
    square: float  # the rows' greatest squared length
    sample: np.ndarray
    labels: np.ndarray


def fit(rows: DataFrame) -> Index:
    """An index for rows (vec_id, label, vector), without its ranges yet."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, square = rows.agg(F.max(F.size("vector")), F.max(squares)).first()
    width, square = width or 0, square or 0.0
    sample = rows.select("label", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    vectors = matrix(sample["vector"].combine_chunks(), width)
    tree = Tree()
    tree.fit(lifted(vectors, square))
    return Index(tree, width, square, vectors, sample["label"].to_numpy())


def pack_leaves(rows: DataFrame, index: Index) -> DataFrame:
    """leaf, ids, labels, vectors: all rows, some hundred of one leaf together.
    Completes the index's ranges."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = index.tree
        for batch in batches:
            leaf = tree.place(lifted(matrix(batch.column("vector"), index.width), index.square))
            empty = pa.nulls(batch.num_rows, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns, empty, empty], names=["leaf", *batch.schema.names, "low", "high"])
        cells = [
            (node * WAYS * WAYS + a * WAYS + b, low[a, b], tree.high[node][a, b])
            for node, low in tree.low.items()
            for a, b in zip(*np.nonzero(np.isfinite(low)), strict=True)
        ]
        if cells:
            cell, low, high = map(pa.array, zip(*cells, strict=True))
            none = [pa.nulls(len(cells), t) for t in (pa.int64(), pa.int64(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([cell, *none, low, high], names=["leaf", "vec_id", "label", "vector", "low", "high"])

    placed = stored(rows.mapInArrow(place, "leaf long, vec_id long, label long, vector array<double>, low double, high double"), "placed-vectors")
    ranges = placed.where("vec_id is null").groupBy("leaf").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    for cell, low, high in ranges.collect():  # as many as the tree has pairs of siblings
        node, a, b = cell // WAYS**2, cell // WAYS % WAYS, cell % WAYS
        index.tree.low.setdefault(node, np.full((WAYS, WAYS), np.inf))[a, b] = low
        index.tree.high.setdefault(node, np.full((WAYS, WAYS), -np.inf))[a, b] = high

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            edges = [0, *(np.flatnonzero(leaf[1:] != leaf[:-1]) + 1).tolist(), len(leaf)]
            parts = [batch.slice(a, min(PACK, end - a)) for start, end in zip(edges, edges[1:]) for a in range(start, end, PACK)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p.column("leaf")[0].as_py() for p in parts], pa.int64()),
                    pa.array([p.column("vec_id").to_pylist() for p in parts], pa.list_(pa.int64())),
                    pa.array([p.column("label").to_pylist() for p in parts], pa.list_(pa.int64())),
                    pa.array([matrix(p.column("vector"), index.width).tobytes() for p in parts], pa.binary()),
                ],
                names=["leaf", "ids", "labels", "vectors"],
            )

    whole = placed.where("vec_id is not null").select("leaf", "vec_id", "label", "vector")
    return stored(
        whole.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(pack, "leaf long, ids array<long>, labels array<long>, vectors binary"),
        "packed-vectors",
    )


def best_in_windows(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Where each line's `k` best scores from `low` to `high` are, with all that tie with the last."""
    inside = np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)
    if scores.shape[1] > k:
        inside[inside < np.partition(inside, -k, axis=1)[:, -k, None]] = -np.inf
    return inside > -np.inf


def search(anchors: DataFrame, packs: DataFrame, index: Index, k: int, same: bool) -> DataFrame:
    """anchor, window, vec_id, score, place: the `k` best rows in each window of scores.

    `anchors` has anchor, label, vector and windows, an array of (low, high); rows have
    the anchor's label if `same`, else another.  Equal scores go by vec_id.
    """

    def told(labels: np.ndarray, others: np.ndarray) -> np.ndarray:
        return (labels[:, None] == others[None, :]) == same

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PACK) for b in batches for at in range(0, b.num_rows, PACK)):
            vectors, labels = matrix(batch.column("vector"), index.width), batch.column("label").to_numpy()
            scores = np.where(told(labels, index.labels), vectors @ index.sample.T, -np.inf)
            windows = [np.array([[w["low"], w["high"]] for w in row]).reshape(-1, 2) for row in batch.column("windows").to_pylist()]
            lowest, highest = np.full(len(labels), np.inf), np.full(len(labels), -np.inf)
            for i, window in enumerate(windows):
                for n, (low, high) in enumerate(window):
                    known = scores[i][(scores[i] >= low) & (scores[i] <= high)]
                    if len(known) >= k:
                        # The sample's rows are rows too, so nothing lower can be among the best.
                        window[n, 0] = low = np.partition(known, -k)[-k]
                    lowest[i], highest[i] = min(lowest[i], low), max(highest[i], high)
            total = (vectors**2).sum(1) + index.square
            outer, inner = (np.sqrt(np.maximum(total - 2 * s, 0)) for s in (lowest, highest))
            centres = np.column_stack([vectors, np.zeros(len(vectors))])
            for leaf, some in index.tree.search(centres, inner, outer):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([leaf], pa.int64()),
                        pa.array([batch.column("anchor").take(pa.array(some)).to_pylist()], pa.list_(pa.int64())),
                        pa.array([labels[some].tolist()], pa.list_(pa.int64())),
                        pa.array([vectors[some].tobytes()], pa.binary()),
                        pa.array([[windows[i].tobytes() for i in some]], pa.list_(pa.binary())),
                    ],
                    names=["leaf", "anchors", "anchor_labels", "anchor_vectors", "windows"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(row: dict, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
            return np.array(row[ids]), np.frombuffer(row[vectors]).reshape(len(row[ids]), index.width)

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                anchor, queries = read(row, "anchors", "anchor_vectors")
                ids, vectors = read(row, "ids", "vectors")
                allowed = told(np.array(row["anchor_labels"]), np.array(row["labels"]))
                scores = np.where(allowed, queries @ vectors.T, -np.inf)
                windows = [np.frombuffer(w).reshape(-1, 2) for w in row["windows"]]
                for n in range(max(map(len, windows))):
                    line = np.array([i for i, w in enumerate(windows) if len(w) > n])
                    low, high = np.array([windows[i][n] for i in line]).T
                    a, b = np.nonzero(best_in_windows(scores[line], low, high, k))
                    found = [anchor[line[a]], np.full(len(a), n), ids[b], scores[line[a], b].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["anchor", "window", "vec_id", "score"])

    reached = anchors.select("anchor", "label", "vector", "windows").mapInArrow(
        reach, "leaf long, anchors array<long>, anchor_labels array<long>, anchor_vectors binary, windows array<binary>"
    )
    # Packs take far more memory than their files suggest, so neither side is broadcast.
    found = reached.join(packs.hint("merge"), "leaf").mapInArrow(compare, "anchor long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `vectors` has vec_id, embedding and label; `is_anchor` tells anchors by vec_id.
    Components are multiplied by `scale` and rounded down.  An anchor's positives are
    its best-scoring other rows of the same label, and a positive's negatives the best
    rows of other labels that score from `low` to `high` percent of it.  Equal scores
    go by vec_id.

    Rows without id, label or vector, or with a component that is NULL or not finite,
    take no part, and repeated rows count once.  Missing components at a vector's end are zero.
    Scores must stay below 2 ** 53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    most = max(positives + 1, negatives)
    rows = whole.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= most).drop("copy").distinct()
    rows = stored(rows, "vectors")
    index = fit(rows)
    packs = pack_leaves(rows, index)

    anchors = whole.where(is_anchor).select("vec_id", "label", "vector").distinct()
    searched = stored(anchors.groupBy("label", "vector").agg(F.min("vec_id").alias("anchor")), "anchors")

    def window(a: Callable | Column, b: Callable | Column) -> Column:
        return F.struct(a.cast("double").alias("low"), b.cast("double").alias("high"))

    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(search(searched.withColumn("windows", everything), packs, index, positives + 1, same=True), "positives")
    near = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    rings = F.transform("near", lambda p: window(F.ceil(p["score"] * low / 100), F.floor(p["score"] * high / 100)))
    hard = search(searched.join(near, "anchor").withColumn("windows", rings), packs, index, negatives, same=False)

    shared = hard.join(near, "anchor").select(
        "anchor", "place", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "near", F.get("near", F.col("window").cast("int")).alias("positive")
    )
    each = anchors.join(searched, ["label", "vector"]).select("anchor", F.col("vec_id").alias("anchor_id"))
    # An anchor that is among its own best rows gives its place to the next one.
    itself = F.exists("near", lambda p: p["vec_id"] == F.col("anchor_id"))
    return (
        each.join(shared, "anchor")
        .where((F.col("positive.vec_id") != F.col("anchor_id")) & ((F.col("positive.place") <= positives) | itself))
        .select(
            "anchor_id",
            F.col("positive.vec_id").alias("positive_id"),
            F.col("place").cast("int").alias("rank"),
            "negative_id",
            F.col("positive.score").alias("positive_score"),
            "negative_score",
        )
    )
