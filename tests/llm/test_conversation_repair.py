"""Conversation repairs against a search over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from tunestar.llm import conversation_repair as C

FOLLOWS = {"": "us", "s": "u", "u": "a", "a": "u"}


def expected(rows):
    """Report, audit and repaired turns of rows [(turn, role, text)] by trying every edit."""
    faults, seen = [], set()
    for _, role, text in rows:
        faults.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserted=0):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def edit(cost, letter, turn, *then):
            rest = best(*then)
            options.append((cost + rest[0], letter + rest[1], (*([turn] if turn else []), *rest[2])))

        new = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[new]
        if inserted < 2:
            edit(5, "I", (name, ""), i, new, inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            edit(2, "D", None, i + 1, last)
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                edit(more + 1, "R", (name, text), i + 1, new)
                if role[:1] and role[:1] in FOLLOWS[last]:
                    edit(more, "K", (role, text), i + 1, role[:1])
        return min(options, default=(10**9, "", ()))

    cost, audit, turns = best(0, "")
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    count = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *count, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), turns


def made_up(seed):
    rng = random.Random(seed)
    turns = sorted(rng.sample(range(12), rng.randrange(9)))
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [(t, rng.choice(roles), rng.choice(["Yes.", "No!\n", "and then", " ", "", f"Turn {t}.", f"turn {t}"])) for t in turns]


@pytest.fixture(params=[1 << 16, 40], ids=["together", "in small portions"])
def portions(request, monkeypatch):
    monkeypatch.setattr(C, "TOGETHER", request.param)


def test_repairs_are_the_cheapest_and_first(spark, portions):
    talks = {k: made_up(k) for k in range(300)}
    talks[1000] = [(t, "user" if t % 2 else "assistant", f"Long talk {t}.") for t in range(700)]
    rows = [(k, *row, 0, "x") for k, talk in talks.items() for row in talk]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int, same string").repartition(3)
    repair = C.repair(table)
    report = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    turns = {}
    for r in repair.turns.collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.position == len(turns[r.conv_id]) - 1
    wanted = {k: expected(tuple(talk)) for k, talk in talks.items() if talk and k < 1000}
    assert {k: report[k] for k in wanted} == {k: w[0] for k, w in wanted.items()}
    assert {k: tuple(turns.get(k, ())) for k in wanted} == {k: w[1] for k, w in wanted.items()}
    assert report[1000] == (0, 0, 0, 0, 0, 2 + 2, "D" + "K" * 698 + "D") and len(turns[1000]) == 698
    prints = {r.conv_id: r.sha256 for r in C.fingerprints(repair.turns).collect()}
    assert prints == {k: hashlib.sha256("\n".join(map(":".join, t)).encode()).hexdigest() for k, t in turns.items()}


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hello?"), (1, 0, "user", "Hello?"), (1, 1, "assistant", "Hi."), (None, 3, "system", "Be kind."), (None, None, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = {r.conv_id: r for r in C.repair(table).report.collect()}
    assert tuple(report[1])[1:] == (0, 1, 1, 0, 2, 4, "DKDK")
    assert report[None].cost == 4 and report[None].audit == "DD"
    empty = C.repair(table.limit(0))
    assert empty.report.collect() == [] and C.fingerprints(empty.turns).collect() == []
    assert re.fullmatch("conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit", ", ".join(empty.report.columns))
