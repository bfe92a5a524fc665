"""Text rules used by the staging loads and the report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(c: Column) -> Column:
    """'' becomes NULL; everything else is kept."""
    return F.nullif(c, F.lit(""))


def blank_as_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL. Other text is not trimmed."""
    # Text from '!' on starts with a visible character, which is cheaper to see than to match.
    return F.when((c >= "!") | ~c.rlike(r"^\s*$"), c)


def truncate_utf8(c: Column, width: int) -> Column:
    """Cut text to its longest prefix of whole UTF-8 characters within `width` bytes.

    Text that already fits is returned untouched.  Otherwise the first `width`
    bytes are taken; if that splits a multi-byte character, up to three more
    trailing bytes are dropped until the prefix is valid UTF-8 again.

    The prefixes are tried by array functions.  Written out one by one for each column
    of a load, they make a method so long that the JVM does not compile it.
    """
    raw = F.encode(c, "UTF-8")
    ends = F.array(*[F.lit(max(width - k, 0)) for k in range(4)])
    prefixes = F.transform(ends, lambda end: F.try_validate_utf8(F.substring(raw, F.lit(1), end).cast("string")))
    cut = F.get(F.filter(prefixes, lambda prefix: prefix.isNotNull()), F.lit(0))
    return F.when(F.octet_length(c) <= width, c).otherwise(cut)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate text and numbers; any NULL part makes the result NULL."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat(*cols)
