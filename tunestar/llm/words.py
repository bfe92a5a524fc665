"""Word splitting with Spark's own functions, shared by the scans that run
entirely inside the JVM.

Two word forms are used.  *Spaced words* are maximal runs of anything but ASCII
white space, kept as written.  *Plain words* are maximal runs of ASCII letters,
ASCII digits and non-ASCII characters after A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII text takes the faster general function,
    which does the same there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def spaced_words(text: Column) -> Column:
    """Words between white space; NULL and blank text give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words between punctuation; NULL and blank text give an empty array."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_PLAIN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that `df` doesn't have (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name
