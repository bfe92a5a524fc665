"""Which keys and value types the raw JSON logs hold, and since when.

A player that renames a key or sends a number as text breaks no reader at once;
the columns just turn NULL.  This inventory shows such changes by day.  Lines are
read where they lie, and each batch of lines leaves its task as a few counts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _object(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key is repeated")
    return found


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only told from other types, so integers of any length may become floats.
_decoder = json.JSONDecoder(object_pairs_hook=_object, parse_int=float, parse_constant=_no_number)


def keys_and_types(line: str) -> set[tuple[str, str]]:
    """(path, type) of every value inside the line's JSON object; list elements share
    the path `p[*]`.  Empty for a line that is no single object, that repeats a key
    within an object, or that is nested deeper than Python's parser goes."""
    try:
        top = _decoder.decode(line)
    except (ValueError, RecursionError):
        return set()
    found, todo = set(), [("$", top)] if isinstance(top, dict) else []
    while todo:
        path, value = todo.pop()
        inside = [(f"{path}.{k}", v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[*]", v) for v in value]
        found.update((p, TYPES[type(v)]) for p, v in inside)
        todo += [(p, v) for p, v in inside if isinstance(v, dict | list)]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for date, line in zip(batch.column("date").to_pylist(), batch.column("line").to_pylist(), strict=True):
            counts.update((date, *found) for found in keys_and_types(line or ""))
        rows = [
            # Half a surrogate pair, which a key may escape, has no UTF-8 form.
            {"date": date, "json_path": path.encode("utf-8", "replace").decode(), "value_type": kind, "n": n}
            for (date, path, kind), n in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("date", pa.date32()), ("json_path", "string"), ("value_type", "string"), ("n", "int64")]))


def log_key_inventory(lines: DataFrame) -> DataFrame:
    """json_path, value_type, n_lines (lines with such a value), first_date and last_date
    (by the dates in their files' names; NULL without one) for raw log lines."""
    date = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    counted = lines.select(date.alias("date"), "line").mapInArrow(_count, "date date, json_path string, value_type string, n long")
    return counted.groupBy("json_path", "value_type").agg(
        F.sum("n").alias("n_lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


LOG_KEYS_SQL = r"""
WITH lines AS (
  SELECT 'log_lines' AS source, path, line, row_number() OVER () AS line_id FROM log_lines
  UNION ALL SELECT 'nested_log_lines', path, line, row_number() OVER () FROM nested_log_lines
), parsed AS (
  SELECT source, line_id, CAST(regexp_extract(path, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS day, CAST(line AS JSON) AS doc
  FROM lines WHERE json_valid(line) AND ltrim(line, E' \t\r\n') LIKE '{%'
), vals AS (
  SELECT source, line_id, day, t.fullkey, t.type,
    count(*) OVER (PARTITION BY source, line_id, t.fullkey) AS copies
  FROM parsed, json_tree(parsed.doc) AS t
), found AS (
  SELECT DISTINCT source, line_id, day, regexp_replace(fullkey, '\[\d+\]', '[*]', 'g') AS json_path,
    CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type) WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS value_type
  FROM vals WHERE fullkey <> '$' AND (source, line_id) NOT IN (SELECT (source, line_id) FROM vals WHERE copies > 1)
)
SELECT source, json_path, value_type, count(*) AS n_lines, min(day) AS first_date, max(day) AS last_date
FROM found GROUP BY source, json_path, value_type
"""
