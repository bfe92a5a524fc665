"""Secret scan: known credential forms, and literals judged by what they are
assigned to.

Three patterns find credentials by form: a value after a credential word
(`assign`), access key ids (`access`) and long hexadecimal runs (`hex`).

The fourth kind, `literal`, reads source code and configuration as assignments.
Each assignment gives a name and a value made of quoted texts, numbers and other
names.  Names that stand for a constant are replaced by it, also through several
steps, so a literal that only reaches `db_password` by way of `x` is found where
it is written.  A literal is scored by the most sensitive name that it reaches
and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_CHARS = 12
KINDS = ("assign", "access", "hex", "literal")

# Parts of names that stand for something secret, and how surely.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 0.9, "credential": 0.9, "credentials": 0.9, "private": 0.7, "auth": 0.7, "key": 0.5,
}
HINT = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)

# A name and its operator; values are read from there, part by part.
ASSIGNMENT = re.compile(r"""(?<![\w.-])[\d.-]*+(?P<name>[A-Za-z_][\w.-]*+)["']?\]?[ \t]*(?::=|=>|=(?!=)|:)[ \t]*(?=[^\s{[;,)}\]])""", re.ASCII)
# Quoted texts end at their closing quote, other parts at blanks and at the
# characters that end a value.  Apostrophes and lone quotes are skipped.
VALUE_PART = re.compile(
    r"""[^\S\n]*+(?:"(?P<double>[^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|"(?P<double_raw>[^"\n]*+)\""""
    r"""|(?:(?<!\w)|(?<=\W[bBfFrRuUL])|(?<=\W[bBfFrR][bBfFrR]))'(?:(?P<single>[^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|(?P<single_raw>[^'\n]*+)')"""
    r"""|(?P<run>[^\s"'+;,)}\]][^\s"';,)}\]]*+)|(?P<skipped>["'+]))""",
    re.ASCII,
)
NAMES = re.compile(r"[A-Za-z_][\w.]*+(?:\+[A-Za-z_][\w.]*+)*+\+?", re.ASCII)
CODE = re.compile(r"[(\[{<]")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
LEAST_SCORE = 0.45


def sensitivity(name: str) -> float:
    """How surely a name stands for something secret, from its words
    (`dbPassword` and `DB_PASSWORD` both hold `password`)."""
    words = [w.lower() for w in NAME_PART.findall(name)]
    return max([SENSITIVE.get(w, 0.0) for w in [*words, *map("".join, zip(words, words[1:], strict=False))]], default=0.0)


def randomness(value: str) -> float:
    """0 for texts that nobody would draw at random (short, with blanks, of one
    character class), up to 1 by bits of entropy per character."""
    if len(value) < 8 or re.search(r"\s", value) or not re.search(r"[0-9]", value) or not re.search(r"[A-Za-z]", value):
        return 0.0
    counts = Counter(value).values()
    bits = -sum(c / len(value) * math.log2(c / len(value)) for c in counts)
    return min(bits / min(4.0, math.log2(len(value))), 1.0)


def read_value(text: str, at: int, end: int) -> tuple[list[tuple[str, int, int]], int]:
    """The parts of the value that begins at `at`, as kind (`quoted`, `plain` or
    `names`), start and end, and where to look for the next assignment."""
    parts: list[tuple[str, int, int]] = []
    while part := VALUE_PART.match(text, at, end):
        kind, at = part.lastgroup, part.end()
        if kind == "skipped":
            continue
        start, stop = part.span(kind)
        if kind != "run":
            parts.append(("quoted", start, stop))
            continue
        names = NAMES.match(text, start, stop)
        if names is not None and names.end() == stop:
            parts.append(("names" if parts else "plain", start, stop))
        elif not parts:
            # A call or an index counts by its name, a token as a whole.
            code = names is not None and CODE.search(text, start, stop) is not None
            parts.append(("plain", start, names.end() if code else stop))
            if names is not None:
                break
        else:
            # Prose, code or another assignment goes on after the value.
            return parts, start if names is not None or parts[-1][0] == "quoted" else parts[-1][1]
    return parts, at


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of the literals that reach a sensitive name.  Quoted
    texts can hold assignments of their own, whose names mean nothing outside."""
    best: dict[tuple[int, int], float] = {}
    regions = [(0, len(text))]
    while regions:
        at, end = regions.pop()
        # Per assignment: the most sensitive name reached, its own literals, and
        # the earlier assignments whose values it takes over.
        reached: list[float] = []
        literals: list[list[tuple[int, int]]] = []
        taken: list[list[int]] = []
        latest: dict[str, int] = {}
        while match := ASSIGNMENT.search(text, at, end):
            parts, at = read_value(text, match.end(), end)
            held, sources = [], []
            for kind, start, stop in parts:
                if kind == "quoted":
                    held.append((start, stop))
                    if text.find("=", start, stop) >= 0 or text.find(":", start, stop) >= 0:
                        regions.append((start, stop))
                    continue
                names = text[start:stop].strip("+").split("+")
                if kind == "plain" and not all(name in latest for name in names):
                    held.append((start, stop))
                sources += [latest[name] for name in names if name in latest]
            latest[match["name"]] = len(reached)
            reached.append(sensitivity(match["name"]))
            literals.append(held)
            taken.append(sources)
        for i in reversed(range(len(reached))):
            if reached[i]:
                for source in taken[i]:
                    reached[source] = max(reached[source], reached[i])
                for start, stop in literals[i]:
                    best[start, stop] = reached[i] * randomness(text[start:stop])
    return [(start, end, score) for (start, end), score in best.items() if score >= LEAST_SCORE]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """kind, start and end (exclusive, in code points) of all secrets, by start
    and then in the order of `KINDS`.  Literals inside another find are left out."""
    found = []
    hinted = HINT.search(text) is not None
    if hinted:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if hinted:
        # In order of their starts, a span lies in an earlier one if that reaches its end.
        forms = sorted(((start, end) for _, start, end in found), reverse=True)
        reached = 0
        for a, b, _ in sorted(assigned_literals(text), key=lambda found: (found[0], -found[1])):
            while forms and forms[-1][0] <= a:
                reached = max(reached, forms.pop()[1])
            if b > reached:
                found.append(("literal", a, b))
            reached = max(reached, b)
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


SPANS = "array<struct<kind: string, start: int, stop: int>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        spans = [
            [{"kind": k, "start": a, "stop": b} for k, a, b in find_secrets(text.as_py() or "")] for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], names=["id", "spans"])


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: the id and `spans`, an array of kind, start and
    stop in code points.  NULL and empty texts have none; other columns are not read."""
    id_type = dict(docs.dtypes)[id_column]
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(_scan, f"id {id_type}, spans {SPANS}").withColumnRenamed("id", id_column)


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by `[secret]`; NULL stays NULL."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _redact_all(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def without_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` with the secrets in its texts redacted; all rows and columns stay."""
    return docs.withColumn(text_column, F.pandas_udf(_redact_all, "string")(F.col(text_column)))
