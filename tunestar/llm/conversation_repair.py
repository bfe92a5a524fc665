"""Repairs the turn structure of conversations at the least cost.

A repaired conversation is empty, or it is an optional system turn and then pairs
of one user turn and one assistant turn.  Turns are kept (K, cost 0), given the
role user or assistant (R, 1), deleted (D, 2) or inserted with an empty text
(I, 5).  Blank turns and repeats of an earlier role and text must go, and a turn
whose text breaks off costs 5 more where it stays.  The edits' letters in order
are the conversation's audit; of several cheapest audits the first in ASCII order
is taken.

The edits form a graph: a node is a place between two turns together with the last
role that the repaired conversation has there, and an edit leads from a node to one
other.  Costs to the end come from one pass over the turns.  Each node then takes
the least letter that keeps its cost, and nodes are ranked by their first 1, 2, 4,
... letters while their pointers double, until every pointer stands at an end.

Costs need a few bytes a turn.  Texts are not gathered: they are sorted into their
conversations and read past the list of surviving turns.

NULL roles and texts are empty; rows of one turn number, and rows without one, which
come first, stand in a fixed order that only depends on role and text.  Rows
without a conversation id are one conversation.  An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.stored import stored

DELETE, INSERT, RESTYLE, BROKEN = 2, 5, 1, 5
LETTERS = "DIKR"
TOGETHER = 1 << 16  # turns of whole conversations that are planned together
NEVER = 1 << 60

# The last role of the repaired part: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])  # what a new turn must be
KEPT = np.full((4, 4), -1)  # by the turn's own role (0: another) and the last role
KEPT[SYSTEM, START] = SYSTEM
KEPT[USER, [START, SYSTEM, ASSISTANT]] = USER
KEPT[ASSISTANT, USER] = ASSISTANT

REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Repair(NamedTuple):
    report: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame  # conv_id, position, role, text; a conversation's turns lie together in order


def _with_facts(conversations: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("same"), role.alias("role"), text.alias("text")
    )


def _costs(roles: list[int], gone: list[bool], broken: list[bool], ends: list[int]) -> np.ndarray:
    """The least cost to the end from every node: a row per place, a column per last role."""
    layers: list[tuple[int, int, int, int]] = []
    for first, end in zip([0, *ends][-2::-1], ends[::-1], strict=True):
        start, system, user, assistant = 0, 2 * INSERT, INSERT, 0
        layers.append((start, system, user, assistant))
        for i in range(end - 1, first - 1, -1):
            before = [start + DELETE, system + DELETE, user + DELETE, assistant + DELETE]
            if not gone[i]:
                more = BROKEN if broken[i] else 0
                as_user = more + user + (roles[i] != USER) * RESTYLE
                as_assistant = more + assistant + (roles[i] != ASSISTANT) * RESTYLE
                before[START] = min(before[START], as_user, more + system if roles[i] == SYSTEM else NEVER)
                before[SYSTEM] = min(before[SYSTEM], as_user)
                before[USER] = min(before[USER], as_assistant)
                before[ASSISTANT] = min(before[ASSISTANT], as_user)
            user = min(before[USER], INSERT + before[ASSISTANT])
            assistant = min(before[ASSISTANT], INSERT + before[USER])
            start, system = min(before[START], INSERT + user), min(before[SYSTEM], INSERT + user)
            layers.append((start, system, user, assistant))
    return np.array(layers[::-1], np.int64)


def least_audits(roles: np.ndarray, gone: np.ndarray, broken: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation.  Turns of all conversations follow each
    other, and `ends` holds the index behind each conversation's last one."""
    cost = _costs(roles.tolist(), gone.tolist(), broken.tolist(), ends.tolist())
    n, last = len(cost), ends + np.arange(len(ends))
    turn = np.ones(n, bool)
    turn[last] = False
    role, stays, more = np.zeros(n, int), turn.copy(), np.zeros(n, int)
    role[turn], stays[turn], more[turn] = roles, ~gone, broken * BROKEN

    place, state = np.arange(n)[:, None], np.arange(4)[None, :]
    kept = KEPT[role]
    onward = np.minimum(place + 1, n - 1)
    target = np.stack([onward * 4 + state, place * 4 + NEXT, onward * 4 + np.maximum(kept, 0), onward * 4 + NEXT], axis=-1).reshape(-1, 4)
    more = np.repeat(more, 4)
    price = np.column_stack([np.full(4 * n, DELETE), np.full(4 * n, INSERT), more, more + RESTYLE])
    turn, stays = np.repeat(turn, 4), np.repeat(stays, 4)
    allowed = np.column_stack([turn, np.ones(4 * n, bool), stays & (kept.reshape(-1) >= 0), stays])
    cost = cost.reshape(-1)
    best = allowed & (price + cost[target] == cost[:, None])
    done = ~best.any(axis=1)  # only at an end, where nothing is missing

    # Ranks by the first letter, then by twice as many each time; an end has none.
    letter = np.where(done, 0, best.argmax(axis=1) + 1)
    jump = np.where(done, np.arange(4 * n), target[np.arange(4 * n), letter - 1])
    rank, left, jumps = letter, (~done).astype(int), [jump]
    while not done[jump].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        left = left + left[jump]
        jump = jump[jump]
        jumps.append(jump)

    # Equal ranks are equal audits, so each different one is spelt out once.
    first = 4 * np.append(0, last[:-1] + 1)
    _, sample, which = np.unique(rank[first], return_index=True, return_inverse=True)
    on = np.zeros(4 * n, bool)
    on[first[sample]] = True
    for jump in jumps:
        on[jump[on]] = True
    path = np.flatnonzero(on & ~done)
    path = path[np.lexsort((-left[path], np.searchsorted(last, path // 4)))]
    letters = "".join(np.array(["", *LETTERS])[letter[path]])
    spelt, at = {}, 0
    for k in np.sort(sample):
        spelt[k] = letters[at : at + left[first[k]]]
        at += left[first[k]]
    return cost[first], [spelt[k] for k in sample[which]]


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by conv_id, in tables of whole conversations with their number as `group`."""
    held: list[pa.RecordBatch] = []
    rows, group, newest, last = 0, -1, 0, object()
    for batch in batches:
        numbers = np.empty(batch.num_rows, np.int64)
        for i, conversation in enumerate(batch.column("conv_id").to_pylist()):
            if conversation != last:
                last, group, newest = conversation, group + 1, rows + i
            numbers[i] = group
        held.append(batch.append_column("group", pa.array(numbers)))
        rows += batch.num_rows
        if newest >= TOGETHER:
            table = pa.Table.from_batches(held)
            yield table.slice(0, newest)
            held = table.slice(newest).combine_chunks().to_batches()
            rows, newest = rows - newest, 0
    if rows:
        yield pa.Table.from_batches(held)


PLAN = [*((c, "long") for c in [*REPORT, "position", "turn", "same"]), ("audit", "string"), ("role", "string"), ("text", "string")]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation's report, and one for each turn that it has after
    the repair, at the row which that turn comes from or stands beside."""
    for table in _together(batches):
        group = table["group"].to_numpy()
        group = group - group[0]
        n, rows = int(group[-1]) + 1, np.arange(len(group))
        ends = np.searchsorted(group, np.arange(n), side="right")
        same, roles = table["same"].to_numpy(), table["initial"].to_numpy()
        blank, broken = (table[c].to_numpy(zero_copy_only=False) for c in ("blank", "broken"))
        order = np.lexsort((rows, same, group))
        again = np.zeros(len(rows), bool)
        again[order[1:]] = (same[order][1:] == same[order][:-1]) & (group[order][1:] == group[order][:-1])
        again &= ~blank
        broken = broken & ~blank & ~again
        cost, audits = least_audits(roles, blank | again, broken, ends)
        fits = np.isin(roles[:-1] * 4 + roles[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        illegal = np.append(False, ~fits & (group[1:] == group[:-1]))
        count = [np.bincount(group, fault, minlength=n).astype(int).tolist() for fault in (blank, again, broken, illegal)]

        turns, ids, keys = table["turn"].to_pylist(), table["conv_id"], same.tolist()
        out: dict[str, list] = {c: [] for c, _ in PLAN}
        of: list[int] = []

        def add(row: int, **values) -> None:
            of.append(row)
            for c, column in out.items():
                column.append(values.get(c))

        first = 0
        for k, end in enumerate(ends.tolist()):
            numbers = {t for t in turns[first:end] if t is not None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            add(first, gaps=gaps, **dict(zip(REPORT[1:-1], (c[k] for c in count), strict=True)), cost=int(cost[k]), audit=audits[k])
            stays = [first + i for i, letter in enumerate(audits[k].replace("I", "")) if letter != "D"]
            position, state, used = 0, START, 0
            for letter in audits[k].replace("D", ""):
                # An inserted turn stands beside the next row that stays, or the last one.
                row = stays[min(used, len(stays) - 1)]
                state = int(KEPT[roles[row], state] if letter == "K" else NEXT[state])
                role = None if letter == "K" else "user" if state == USER else "assistant"
                add(row, position=position, turn=turns[row], same=keys[row], role=role, text="" if letter == "I" else None)
                position += 1
                used += letter != "I"
            first = end
        columns = [ids.take(pa.array(of, pa.int64())).combine_chunks()]
        columns += [pa.array(out[c], pa.int64() if t == "long" else pa.string()) for c, t in PLAN]
        yield from pa.Table.from_arrays(columns, names=["conv_id", *(c for c, _ in PLAN)]).to_batches(4096)


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Planned turns with their texts, which come right behind them in the order of rows."""
    place, planned = None, []
    for batch in batches:
        out: list[tuple] = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "same", "position", "role", "text")]
        for *here, position, role, text in zip(*columns, strict=True):
            if here != place:
                place, planned = here, []
            if position is not None:
                planned.append((position, role, text))
                continue
            for position, new_role, new_text in planned:
                out.append((here[0], position, role if new_role is None else new_role, text if new_text is None else new_text))
            planned = []
        if out:
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=["conv_id", "position", "role", "text"]
            )


def repair(conversations: DataFrame) -> Repair:
    """Finds each conversation's faults and cheapest repair, and carries it out.

    gaps counts the turn numbers missing between the first and the last one; blank,
    duplicate and truncated count the rows by their first fault, and illegal the
    neighbouring roles that don't follow each other.  Columns other than conv_id,
    turn, role and text are ignored.
    """
    rows = _with_facts(conversations)
    kind = rows.schema["conv_id"].dataType.simpleString()
    initial = F.substring("role", 1, 1)
    facts = rows.select(
        "conv_id",
        "turn",
        "same",
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0).cast("long").alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken"),
    )
    plan = stored(
        facts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "same")
        .mapInArrow(_plan, f"conv_id {kind}, " + ", ".join(f"{c} {t}" for c, t in PLAN)),
        "conversation-plan",
    )
    planned = plan.where("position is not null").select("conv_id", "turn", "same", "position", "role", "text")
    texts = rows.select("conv_id", "turn", "same", F.lit(None).cast("long").alias("position"), "role", "text")
    turns = (
        planned.union(texts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "same", F.col("position").asc_nulls_last())
        .mapInArrow(_spell_out, f"conv_id {kind}, position long, role string, text string")
    )
    return Repair(plan.where("position is null").select("conv_id", *REPORT, "audit"), turns)


def fingerprints(turns: DataFrame) -> DataFrame:
    """conv_id, sha256: a hash of every repaired conversation's `role:text` lines.

    `turns` comes from `repair` as it is: a conversation's turns follow each other,
    so they are hashed as they pass.  Conversations without turns have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            out = []
            for conversation, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = conversation, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield table(out, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if digest:
            yield table([(now, digest.hexdigest())], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "sha256"])

    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
