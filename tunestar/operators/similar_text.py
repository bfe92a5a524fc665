"""Joining texts that differ by a few characters.

A text of n characters may differ from its partner in n // 10 of them.  Cut into
one piece more than that, at least one piece stands unchanged in the partner, near
the same place.  So pieces are joined by equality, and only pairs that share one are
measured; no text is compared with all others.  The i-th piece can be chosen such that
at most i characters differ before it (counting from 0), and the others after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def compared(text: Column) -> Column:
    """The form in which texts are compared: lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def allowed(length: Column) -> Column:
    """How many characters of a text of this length may differ: a tenth, rounded down."""
    return F.floor(length / 10).cast("int")


def _size(length: Column) -> Column:
    """Length of the pieces into which a text of this length is cut."""
    return F.floor(length / (allowed(length) + 1)).cast("int")


def _piece(text: Column, at: Column, size: Column) -> Column:
    return F.struct(F.substring(text, at + 1, size).alias("piece"), at.cast("int").alias("at"))


def similar_texts(left: DataFrame, right: DataFrame, text: str, other: str, by: Sequence[str] = ()) -> DataFrame:
    """`by`, `text`, `other`, distance: rows of `left` and `right` with equal `by` columns
    whose texts differ by at most a tenth of the characters of `text`.

    `left` has the columns `by` and `text`, `right` has `by` and `other`; each row should
    be there once.  A pair is returned once, NULL texts never.
    """
    t, o = F.col(text), F.col(other)
    n, m = F.char_length(t), F.char_length(o)
    cut = F.transform(F.sequence(F.lit(0), allowed(n)), lambda i: F.struct(_piece(t, i * _size(n), _size(n)).alias("p"), i.alias("nth")))
    wanted = left.where(t.isNotNull()).select(*by, text, F.inline(cut)).select(*by, text, "p.*", "nth")

    # Partners of a text with m characters have between m / 1.1 and m / 0.9 of them.
    lengths = F.sequence(F.ceil(m * 10 / 11), F.floor(m * 10 / 9))
    sizes = F.array_distinct(F.transform(lengths, _size))
    grams = F.flatten(F.transform(sizes, lambda size: F.transform(F.sequence(F.lit(0), m - size), lambda i: _piece(o, i, size))))
    held = right.where(o.isNotNull()).select(*by, other, F.inline(grams)).withColumnRenamed("at", "place")

    moved = F.col("place") - F.col("at")
    near = (F.abs(moved) <= F.col("nth")) & (F.abs(m - n - moved) <= allowed(n) - F.col("nth"))
    # The pieces take many times the room of their texts, so neither side is sent to all tasks.
    pairs = wanted.join(held.hint("merge"), [*by, "piece"]).where(near).select(*by, text, other).distinct()
    return pairs.withColumn("distance", F.levenshtein(t, o)).where(F.col("distance") <= allowed(n))
