"""Quality classifier: gradient-boosted trees over statistics of a document's text.

The trees are trained by Spark on histograms of a bounded sample of labelled
documents.  For scoring they are flattened into arrays, and all documents of a
batch walk down a tree together, one level per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.hashed_text import BLANK, STEP, mix, slices, window_hashes, word_hashes
from tunestar.llm.stored import stored

SAMPLE = 20_000  # labelled documents used for training, at most
TREES, DEPTH, BINS = 20, 4, 64

# Kinds of bytes whose share of a text is a statistic.
CLASSES = {
    "blank": [i for i in range(256) if BLANK[i]],
    "line_feed": [10],
    "capital": range(65, 91),
    "small": range(97, 123),
    "digit": range(48, 58),
    "stop": b".,;:?",
    "exclamation": b"!",
    "symbol": b"#*$%&|<>@^~=+_{}[]\\/",
    "quote": b"\"'()-`",
    "beyond_ascii": range(128, 256),
}


def repeated_share(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row, the share of its hashes that repeat an earlier one."""
    keys = mix(hashes ^ (row.astype(np.uint64) + np.uint64(1)) * STEP)
    distinct = np.bincount(row[np.unique(keys, return_index=True)[1]], minlength=rows)
    total = np.bincount(row, minlength=rows)
    return 1 - distinct / np.maximum(total, 1)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text, all 0 for an empty text."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    shares = []
    for kind in CLASSES.values():
        member = np.zeros(256, np.int64)
        member[list(kind)] = 1
        total = np.append(0, np.cumsum(member[data]))
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
    words, begins = word_hashes(data, offsets)
    count = np.diff(begins)
    row = np.repeat(np.arange(rows), count)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    threes = window_hashes(words, 3)
    inside = row[: len(threes)] == row[2:] if len(threes) else np.zeros(0, bool)
    return np.column_stack(
        [
            np.log1p(size),
            np.log1p(count),
            size / np.maximum(count, 1),
            *shares,
            repeated_share(words, row, rows),
            np.bincount(row[same], minlength=rows) / np.maximum(count, 1),
            repeated_share(threes[inside], row[: len(threes)][inside], rows),
        ]
    )


@dataclass(frozen=True)
class FlatTrees:
    """All trees' nodes in one set of arrays.  A leaf is its own left and right
    child.  `roots` are the trees' first nodes, and a score is the logistic
    function of the leaves' values added up."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        every = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[every, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def flatten(model) -> FlatTrees:
    """The trees of a fitted GBTClassifier as arrays."""
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, 2 * weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes, strict=True))
    return FlatTrees(np.array(roots), feature.astype(int), threshold, left.astype(int), right.astype(int), value, DEPTH)


def constant(share: float) -> FlatTrees:
    """One leaf that gives every text the same score."""
    share = min(max(share, 0.001), 0.999)
    zero = np.zeros(1, int)
    return FlatTrees(zero, zero, np.zeros(1), zero, zero, np.array([np.log(share / (1 - share))]), 0)


def held_out(doc_id: str) -> Column:
    """A fifth of all documents, never trained on: crc32 of the id as text, modulo 5, is 0."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches, "text"):
        numbers = pa.array(list(text_statistics(data, offsets)), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([rows.column("label"), numbers], names=["label", "numbers"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FlatTrees:
    """Trees trained on up to `sample` labelled documents outside the held-out
    fifth, chosen by a hash of their id.

    `labels` has doc_id and quality (0 or 1); NULLs are left out.  With labels of
    one kind only, every text scores their share; without labels, one half.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    chosen = usable.select("doc_id", F.col("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "labels")), "doc_id")
    examples = stored(labelled.select("label", "text").mapInArrow(_describe, "label double, numbers array<double>"), "examples")
    shares = examples.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if shares[0] is None or shares[1] == shares[2]:
        return constant(0.5 if shares[0] is None else shares[0])
    # Each split chooses among a third of the statistics, so that trees differ in what they rely on.
    trees = GBTClassifier(
        labelCol="label", maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, featureSubsetStrategy="onethird", seed=1
    )
    return flatten(trees.fit(examples.select("label", array_to_vector("numbers").alias("features"))))


def score_documents(docs: DataFrame, trees: FlatTrees) -> DataFrame:
    """One row per row of `docs`: doc_id and score, 0 to 1, higher for better
    quality.  Only the text decides; NULL counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(trees.score(text_statistics(data, offsets)))], names=["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
