"""Numeric rules: truncating division and truncating decimal conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(a: Column, b: Column) -> Column:
    """a / b with the fraction dropped; NULL when b is 0 or NULL."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def truncate_decimal(text: Column, precision: int, scale: int) -> Column:
    """Numeric text to decimal(precision, scale), cut toward zero, never rounded.

    Returns NULL when the text is not a number or the value does not fit.
    """
    # Digits beyond the widest scale would round the cast.
    digits = F.regexp_replace(F.trim(text), r"^([+-]?[0-9]*[.][0-9]{18})[0-9]+$", "$1")
    wide = digits.try_cast("decimal(38,18)")
    cut = F.when(wide >= 0, F.floor(wide, F.lit(scale))).otherwise(F.ceil(wide, F.lit(scale)))
    return cut.try_cast(f"decimal({precision},{scale})")
