"""Training sequences written to disk in the order in which training reads them.

All documents' token ids, each followed by an end id, form one stream that is
cut into sequences of `length` ids; the last one is filled with the end id.  A
keyed Feistel network permutes the sequence numbers: it mixes the two halves of
a number over a few rounds, and where a result lies outside the range of the
numbers it is permuted again (cycle-walking) until it lies inside.  So every
sequence has its slot, and every slot its sequence, without a table or a sort.

Slots are stored in shards of a fixed number of records of a fixed size.  A
record is the slot's sequence number, the document that its first id belongs to
and that id's place in the document (little-endian, 8 bytes each), the ids (2 or
4 bytes each), and a line feed.  Reading can start at any slot.

The documents must be a stored table: they are tokenized twice, to count and to
write, and both passes must see them in the same files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.hashed_text import mix
from tunestar.llm.tokens import encoder

ROUNDS = 4


def permuted(numbers: np.ndarray, total: int, key: int, back: bool = False) -> np.ndarray:
    """The slot of each number below `total` under `key`, or with `back` the
    number in each slot."""
    half = np.uint64(max((int(total - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(numbers, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(ROUNDS)[:: -1 if back else 1]:
            secret = np.uint64((key * ROUNDS + r) % (1 << 64))
            if back:
                left, right = right ^ (mix(mix(left + np.uint64(1)) ^ secret) & mask), left
            else:
                left, right = right, left ^ (mix(mix(right + np.uint64(1)) ^ secret) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Layout:
    """What a reader needs to know about a written order."""

    sequences: int
    length: int  # ids per sequence
    per_shard: int  # records per shard
    id_bytes: int  # 2 or 4

    @property
    def record(self) -> np.dtype:
        ids = ("ids", f"<u{self.id_bytes}", self.length)
        return np.dtype([("sequence", "<i8"), ("doc_id", "<i8"), ("start", "<i8"), ids, ("end", "u1")])


def _documents(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int, bytes]]:
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts), strict=True):
                yield -1 if doc is None else doc, ids + end


def _count(tokenizer: str, end_id: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(len(ids) // 4 for _, ids in _documents(batches, tokenizer, end_id))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "ids": [total]})

    return count


def _pieces(tokenizer: str, end_id: int, first_id: dict[int, int], layout: Layout, key: int):
    """Each document's share of every sequence that it reaches, by shard and slot."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        at = first_id[part]
        rows: list[tuple[int, int, int, int, bytes]] = []

        def flush() -> pa.RecordBatch:
            sequence, offset, doc, start, ids = zip(*rows, strict=True)
            slots = permuted(np.array(sequence), layout.sequences, key)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(slots // layout.per_shard), pa.array(slots), *map(pa.array, (sequence, offset, doc, start)), pa.array(ids, pa.binary())],
                names=["shard", "slot", "sequence", "offset", "doc_id", "start", "ids"],
            )

        for doc, ids in _documents(batches, tokenizer, end_id):
            ids = np.frombuffer(ids, "<u4").astype(f"<u{layout.id_bytes}")
            start = 0
            while start < len(ids):
                sequence, offset = divmod(at, layout.length)
                piece = ids[start : start + layout.length - offset]
                rows.append((sequence, offset, doc, start, piece.tobytes()))
                start += len(piece)
                at += len(piece)
            if len(rows) >= 4096:
                yield flush()
        if rows:
            yield flush()
        if at != first_id[part + 1]:
            raise RuntimeError("the documents changed between counting and writing; store them first")

    return pieces


def _records(layout: Layout, end_id: int):
    """Whole records from the pieces of a task, which come sorted by slot and offset."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = np.full(layout.length, end_id, f"<u{layout.id_bytes}").tobytes()
        shard = slot = None
        head, ids, shards, done = b"", [], [], []

        def close() -> None:
            body = b"".join(ids)
            shards.append(shard)
            done.append(head + body + fill[len(body) :] + b"\n")

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(done, pa.binary())], names=["shard", "record"])
            shards.clear()
            done.clear()
            return out

        for batch in batches:
            for row in batch.to_pylist():
                if row["slot"] != slot:
                    if slot is not None:
                        close()
                    if len(done) >= 1024:
                        yield flush()
                    shard, slot, ids = row["shard"], row["slot"], []
                    head = np.array([row["sequence"], row["doc_id"], row["start"]], "<i8").tobytes()
                ids.append(row["ids"])
        if slot is not None:
            close()
            yield flush()

    return records


def write_in_order(
    docs: DataFrame, path: str, tokenizer: str, key: int, length: int = 1024, per_shard: int = 4096, end_id: int = 0, id_bytes: int = 2
) -> Layout:
    """Write every document's ids to `path`, one folder per shard, in training order.

    NULL and empty texts are the single `end_id`; a NULL doc_id is stored as -1.
    An empty table writes no shard.  `path` must not exist.
    """
    source = docs.select("doc_id", "text")
    counts = {r["part"]: r["ids"] for r in source.mapInArrow(_count(tokenizer, end_id), "part long, ids long").collect()}
    first_id, total = {0: 0}, 0
    for part in range(max(counts, default=-1) + 1):
        total += counts.get(part, 0)
        first_id[part + 1] = total
    layout = Layout(-(-total // length), length, per_shard, id_bytes)
    shards = max(-(-layout.sequences // per_shard), 1)
    record = source.mapInArrow(
        _pieces(tokenizer, end_id, first_id, layout, key),
        "shard long, slot long, sequence long, offset long, doc_id long, start long, ids binary",
    )
    (
        # One task per shard: a range of slots that all hold the same number of records.
        record.repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "slot", "offset")
        .mapInArrow(_records(layout, end_id), "shard long, record binary")
        # The text writer stores the bytes as they are and ends each with a line feed.
        .select("shard", F.expr("cast(substring(record, 1, length(record) - 1) as string)").alias("record"))
        .write.partitionBy("shard")
        .text(path)
    )
    return layout


def read_in_order(spark: SparkSession, path: str, layout: Layout, first_slot: int = 0) -> DataFrame:
    """slot, sequence, doc_id, start, ids: the records from `first_slot` on.
    Only the shards that hold them are read."""
    if not layout.sequences:
        return spark.createDataFrame([], "slot long, sequence long, doc_id long, start long, ids binary")
    files = spark.read.format("binaryFile").option("basePath", path).load(path).where(F.col("shard") >= first_slot // layout.per_shard)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                records = np.frombuffer(content.as_buffer(), layout.record)
                slots = shard * layout.per_shard + np.arange(len(records))
                for at in range(0, len(records), 1024):
                    some = records[at : at + 1024]
                    chosen = slots[at : at + 1024] >= first_slot
                    some = some[chosen]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(slots[at : at + 1024][chosen]),
                            *(pa.array(np.ascontiguousarray(some[c])) for c in ("sequence", "doc_id", "start")),
                            pa.array([ids.tobytes() for ids in some["ids"]], pa.binary()),
                        ],
                        names=["slot", "sequence", "doc_id", "start", "ids"],
                    )

    return files.select(F.col("shard").cast("long").alias("shard"), "content").mapInArrow(
        unpack, "slot long, sequence long, doc_id long, start long, ids binary"
    )
