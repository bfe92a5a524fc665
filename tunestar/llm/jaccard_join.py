"""Near-duplicate documents by an exact join on shared word shingles.

A document's set holds the hashes of its distinct `width`-word shingles.  Two
documents link when their sets' intersection is at least `percent` percent of
their union.  The join is exact (up to equal 64-bit hashes) and works on
distinct sets, so copies of a document cost nothing:

1. Most documents share too little with all others to link with any.  Of each
   set, the smallest hashes (a fixed share, `SAMPLE` percent beyond what a link
   may leave unshared) are counted over the corpus; a set that links has enough
   of them in common with another set.  The rest are done.
2. The remaining sets order their shingles by how many sets hold them.  Linked
   sets share one of their rarest few, so sets that are connected through rare
   shingles form the groups inside which all links lie.
3. Each group is cut into tiles of similar set sizes.  In a tile, sets are
   compared by bitmap signatures first: shingles toggle the bit of their hash,
   and the number of differing bits bounds the difference from below, hence the
   overlap from above.  Pairs within the bound are intersected exactly.  Sets
   already known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.components import connected_components
from tunestar.llm.hashed_text import STEP, mix, slices, window_hashes, word_hashes
from tunestar.llm.stored import small_or_shuffled, stored
from tunestar.llm.words import fresh_name

SAMPLE = 15
TILE = 512  # sets compared at once


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's begin.
    A text of fewer words is one shingle; a text without words has none."""
    words, begins = word_hashes(data, offsets, lower=True)
    hashes = window_hashes(words, width)
    count = np.diff(begins)
    sizes = np.zeros(len(count), np.int64)
    sets = []
    for i, n in enumerate(count):
        if n >= width:
            s = np.sort(hashes[begins[i] : begins[i] + n - width + 1])
            s = s[np.append(True, s[1:] != s[:-1])]
        elif n:
            s = window_hashes(words[begins[i] : begins[i + 1]], int(n)) ^ mix(np.array([n], np.uint64))
        else:
            continue
        sets.append(s)
        sizes[i] = len(s)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum(sizes))


def set_keys(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number per set that equal sets share; 0 for the empty set."""
    total = np.append(np.uint64(0), np.cumsum(mix(tokens ^ STEP)))
    return np.where(np.diff(begins) > 0, mix(total[begins[1:]] - total[begins[:-1]]) | np.uint64(1), np.uint64(0)).view(np.int64)


def part_of(nodes: np.ndarray) -> np.ndarray:
    """31 bits of each set's number, above a free lowest bit."""
    return (nodes >> np.uint64(32) << np.uint64(1)) & np.uint64(0xFFFFFFFF)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            tokens, begins = shingle_sets(data, offsets, width)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(begins)), pa.array(set_keys(tokens, begins))], names=["id", "size", "node"]
            )

    return describe


def _sample(width: int, percent: int, buckets: int):
    """Per batch and bucket: sampled shingles with their sets, and the sets that
    share some inside the batch already, with how many (`known`)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches, "text"):
            tokens, begins = shingle_sets(data, offsets, width)
            nodes = set_keys(tokens, begins)
            fresh = np.zeros(len(nodes), bool)
            fresh[np.unique(nodes, return_index=True)[1]] = True
            size = np.diff(begins) * fresh
            take = np.minimum(size, size * (100 - percent + SAMPLE) // 100 + 1)
            if not take.sum():
                continue
            at = np.repeat(begins[:-1] - np.append(0, np.cumsum(take)[:-1]), take) + np.arange(take.sum())
            token, node = tokens[at], np.repeat(nodes, take).view(np.uint64)
            order = np.argsort(token)
            token, node = token[order], node[order]
            head = np.append(True, token[1:] != token[:-1])
            shared = ~head
            shared[:-1] |= ~head[1:]
            # Counts are summed by part in the end, so any bucket will do for them.
            part, count = np.unique(part_of(node[shared]), return_counts=True)
            known_bucket = ((part >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(known_bucket, kind="stable")
            known, known_bucket = (part << np.uint64(32) | count.astype(np.uint64))[order], known_bucket[order]
            # One set stands for all that share a shingle here; the low bit of
            # its number says that it has been counted.
            mark = part_of(node[head]) | shared[head].astype(np.uint64)
            token = token[head]
            bucket = (token % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            token, mark, bucket = token[order], mark[order], bucket[order]
            packed = (token >> np.uint64(32) << np.uint64(32)) | mark
            used = np.union1d(bucket, known_bucket)

            def binaries(values: np.ndarray, held: np.ndarray) -> pa.Array:
                ends = np.append(np.searchsorted(held, used), len(held))
                offset = (ends * values.itemsize).astype(np.int32)
                return pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offset), pa.py_buffer(values.tobytes())])

            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), binaries(packed, bucket), binaries(known, known_bucket)],
                names=["bucket", "packed", "known"],
            )

    return send


def _count_shared(table: pa.Table) -> pa.Table:
    """part (31 bits of a set's number), shared: sampled shingles that the set
    has in common with another one."""
    packed = np.unique(np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64))
    # Copies of a set in several batches count once.
    packed = packed[np.append(packed[1:] >> np.uint64(1) != packed[:-1] >> np.uint64(1), True)[: len(packed)]]
    token, mark = packed >> np.uint64(32), packed & np.uint64(0xFFFFFFFF)
    head = np.append(True, token[1:] != token[:-1])
    shared = ~head
    shared[:-1] |= ~head[1:]
    new = mark[shared & (mark & np.uint64(1) == 0)].astype(np.uint32)
    new, times = np.unique(new, return_counts=True)
    known = np.frombuffer(b"".join(table.column("known").to_pylist()), np.uint64)
    part, at = np.unique(np.concatenate([new, (known >> np.uint64(32)).astype(np.uint32)]), return_inverse=True)
    count = np.bincount(at, np.concatenate([times, known & np.uint64(0xFFFFFFFF)]), len(part))
    return pa.table({"part": part.astype(np.int64), "shared": count.astype(np.int64)})


def _tokens(width: int):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches, "text"):
            values, begins = shingle_sets(data, offsets, width)
            offset = (begins * 8).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(set_keys(values, begins)),
                    pa.array(np.diff(begins)),
                    pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(values.view(np.int64))),
                ],
                names=["node", "size", "tokens"],
            )

    return tokens


def link_tile(nodes: np.ndarray, sets: list[np.ndarray], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is linked among `sets` (sorted arrays), beyond
    what the equal numbers in `known` say is connected already."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, known, sets = nodes[order], known[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    bits = 64
    while bits < size.max(initial=0):
        bits *= 2
    signature = np.zeros((len(sets), bits // 64), np.uint64)
    for i, s in enumerate(sets):
        odd = np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        signature[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)

    links = []
    waiting = np.ones(len(sets), bool)
    while waiting.any():
        first = int(np.argmax(waiting))
        queue = list(np.flatnonzero(waiting & (known == known[first])))
        waiting[queue] = False
        while queue:
            x = queue.pop()
            # Sizes are sorted: partners lie in one stretch.
            a = np.searchsorted(size, -(-percent * size[x] // 100))
            b = np.searchsorted(size, 100 * size[x] // percent, side="right")
            near = a + np.flatnonzero(waiting[a:b])
            differing = np.bitwise_count(signature[near] ^ signature[x]).sum(axis=1, dtype=np.int64)
            both = size[near] + size[x]
            # With a difference of d, the intersection is (both - d) / 2 at most
            # and the union (both + d) / 2 at least.
            for y in near[100 * (both - differing) >= percent * (both + differing)]:
                if not waiting[y]:
                    continue
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= percent * (size[x] + size[y] - shared):
                    links.append((int(nodes[x]), int(nodes[y])))
                    joined = np.flatnonzero(waiting & (known == known[y]))
                    waiting[joined] = False
                    queue += list(joined)
    return links


def _link(percent: int):
    def link(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
        tokens = table.column("tokens").combine_chunks()
        sets = [tokens[int(i)].values.to_numpy().view(np.uint64) for i in first]
        links = link_tile(nodes, sets, table.column("known").to_numpy()[first], percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _in_tiles(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    # A large group's tiles go to different tasks.
    return members.repartition(*keys).groupBy(*keys).applyInArrow(_link(percent), "a long, b long")


def candidates(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """node, size, tokens of the sets that share enough sampled shingles to link."""
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        docs.select("text")
        .mapInArrow(_sample(width, percent, buckets), "bucket int, packed binary, known binary")
        .groupBy("bucket")
        .applyInArrow(_count_shared, "part long, shared long")
        .groupBy("part")
        .agg(F.sum("shared").alias("shared"))
    )
    sets = described.where("size > 0").groupBy("node", "size").agg(F.min("id").alias("id"))
    # A partner may be smaller by `percent`, and then has fewer sampled shingles to share.
    least = F.floor(F.floor(F.col("size") * percent / 100) * SAMPLE / 100)
    part = F.shiftrightunsigned("node", 32) * 2 % (1 << 32)
    enough = sets.withColumn("part", part).join(counts, "part").where(F.col("shared") >= F.greatest(least, F.lit(1)))
    chosen = enough.select("id", F.col("node").alias("chosen"))
    return docs.select("id", "text").join(chosen, "id", "left_semi").select("text").mapInArrow(
        _tokens(width), "node long, size long, tokens array<long>"
    )


def groups(sets: DataFrame, percent: int) -> DataFrame:
    """node, component: groups of sets connected by sharing one of their rarest
    shingles; two linked sets are always in one group."""
    tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    held = tokens.join(counts, "token").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("held")
    )
    # Shingles without another holder come first in the order and link nothing.
    needed = F.ceil(F.col("size") * percent / 100)
    prefix = F.greatest(F.size("held") - needed + 1, F.lit(0)).cast("int")
    rare = held.select("node", F.explode(F.slice("held", 1, prefix)["token"]).alias("token"))
    rare = stored(rare, "rare-shingles")
    least = rare.groupBy("token").agg(F.min("node").alias("b"))
    return connected_components(rare.join(least, "token").select(F.col("node").alias("a"), "b").distinct())


def linked(sets: DataFrame, percent: int, tile: int = TILE) -> DataFrame:
    """node, component: the sets that link with another one, by connected component."""
    grouped = stored(sets.join(groups(sets, percent), "node"), "shingle-groups")
    blocks = F.ceil(F.col("members") / tile)
    counted = grouped.groupBy("component").agg(F.count("*").alias("members"))
    placed = grouped.join(counted.select("component", blocks.alias("blocks")), "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    links = stored(_in_tiles(placed.withColumn("known", F.col("node")), ["component", "block"], percent), "links")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return connected_components(links)
    return connected_components(links.union(across_blocks(large, links, percent, tile)))


def across_blocks(large: DataFrame, links: DataFrame, percent: int, tile: int) -> DataFrame:
    """Links between the blocks of groups that fill more than one tile.

    One set of each connected part is compared with those of the other parts
    first, which joins the parts of a large group of near copies.  Then every
    set outside its group's largest part meets all blocks of the group, so no
    link is missed, while sets of the largest part stay in their own block.
    """

    def parts(found: DataFrame) -> DataFrame:
        known = connected_components(found).withColumnRenamed("component", "known")
        return large.join(known, "node", "left").withColumn("known", F.coalesce("known", "node"))

    leaders = parts(links).where("known = node").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("blocks") / 8)))
    more = stored(links.union(_in_tiles(leaders, ["component", "block"], percent)), "links")

    joined = stored(parts(more), "parts")
    sizes = joined.groupBy("component", "known").count()
    largest = sizes.groupBy("component").agg(F.max_by("known", F.struct("count", "known")).alias("largest"), F.count("*").alias("n"))
    split = joined.join(largest.where("n > 1").drop("n"), "component")
    minor = split.where("known <> largest")
    minor_blocks = minor.groupBy("component").agg(F.ceil(F.count("*") / tile).alias("minors"))
    split = split.join(minor_blocks, "component")
    own = split.withColumn("minor", F.explode(F.sequence(F.lit(0).cast("long"), F.col("minors") - 1)))
    every = (
        split.where("known <> largest")
        .withColumn("minor", F.pmod(F.xxhash64("node", F.lit(2)), "minors"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    columns = ["component", "block", "minor", "node", "tokens", "known"]
    return more.union(_in_tiles(own.select(columns).union(every.select(columns)), ["component", "block", "minor"], percent))


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of `docs`: the id, n_shingles and component_id, the
    smallest id that links lead to, its own included.

    A-Z is lower-cased; words are runs of anything but ASCII white space.  NULL
    texts and texts without words have no shingles and link with nothing.
    Repeated rows and copies have equal sets and share a component.  Other
    columns of `docs` are not read.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = dict(docs.dtypes)[id_column]
    described = stored(source.mapInArrow(_describe(width), f"id {id_type}, size long, node long"), "shingle-sets")
    parts = linked(stored(candidates(source, described, width, percent), "candidates"), percent)
    sets = described.where("size > 0").groupBy("node").agg(F.min("id").alias("least"))
    grouped = sets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("node", "component_id")
    return described.join(named, "node", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of `docs`, all columns unchanged, with one row left of each group:
    that of the smallest doc_id, and one of its repeated rows.

    Rows without a doc_id give way to linked rows that have one; among
    themselves only copies are removed.
    """
    groups = stored(near_duplicates(docs, width, percent), "near-duplicates")
    stays = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = stored(groups.groupBy("doc_id").agg(stays.alias("stays"), F.count(F.lit(1)).alias("rows")), "chosen-documents")
    # Texts only move where there are too many ids to send to every task.
    gone = small_or_shuffled(ids.where("not stays").select(F.col("doc_id").alias("gone")))
    remaining = docs.join(gone, docs.doc_id.eqNullSafe(gone.gone), "left_anti")
    if ids.where("stays and rows > 1").isEmpty():
        return remaining
    copy = fresh_name(docs, "copy")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return remaining.withColumn(copy, F.row_number().over(same)).where(F.col(copy) == 1).drop(copy)
