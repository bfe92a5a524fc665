"""Column-level functions, all built from JVM-side Spark SQL expressions."""

from tunestar.functions.text import blank_as_null, concat_text, empty_as_null, truncate_utf8
from tunestar.functions.time import (
    calendar_parts,
    epoch_millis_to_timestamp,
    iso_week_start,
    weekday_name,
    weekday_sunday0,
)
from tunestar.functions.numeric import integer_divide, truncate_decimal

__all__ = [
    "blank_as_null",
    "calendar_parts",
    "concat_text",
    "empty_as_null",
    "epoch_millis_to_timestamp",
    "integer_divide",
    "iso_week_start",
    "truncate_decimal",
    "truncate_utf8",
    "weekday_name",
    "weekday_sunday0",
]
