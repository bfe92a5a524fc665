"""Raw JSON to typed staging rows, with rejected records set aside.

Rules (shared by the activity log and the song catalogue):

* A record whose text is empty or white space only holds nothing and is skipped.
* Any other record must be exactly one JSON object with no repeated key.  The
  text is parsed once as the JSON array ``[<text>,"<hash of the text>"]``: two
  objects on one line, trailing text, truncation, a repeated key or a non-object
  all fail that parse or the check that the hash comes second.
* Keys map by exact name to the spec's columns, or a list of JSON paths gives
  each column its place in the object.  Missing keys and JSON nulls give NULL;
  unknown keys are ignored.
* Text: '' and white-space-only become NULL; longer text is cut to whole UTF-8
  characters within the column's byte width.
* Numbers and numeric text convert to the column type; decimals are cut toward
  zero.  A non-NULL value that does not convert, or does not fit, rejects the
  record.

Parsing is one `try_parse_json` per record plus one `try_variant_get` per
column, all JVM-side, so the load is a single narrow map over the input.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.numeric import truncate_decimal
from tunestar.functions.text import blank_as_null, truncate_utf8
from tunestar.functions.time import epoch_millis_to_timestamp
from tunestar.schema import STAGING_EVENTS, STAGING_SONGS, ColumnSpec, TableSpec

BLANK = "blank"
REJECTED = "rejected"
ACCEPTED = "accepted"

_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


class LoadRejected(RuntimeError):
    """Raised by a strict load when some record is rejected."""


def _convert(raw: Column, col: ColumnSpec) -> tuple[Column, Column]:
    """(typed value, conversion-failed flag) for one column's raw text."""
    text = blank_as_null(raw)
    t = col.data_type
    if t == "string":
        value = truncate_utf8(text, col.width) if col.width else text
        return value, F.lit(False)
    if t in ("int", "bigint", "double"):
        # A cast alone also takes forms such as '1.5d'.
        value = text.try_cast(t)
        form = F.trim(text).rlike(_NUMBER)
        # Whole numbers that are written back as the same text need no look at their form.
        value = F.when(form if t == "double" else (value.cast("string") == text) | form, value)
    elif t == "timestamp_ntz":
        ms = text.try_cast("bigint")
        value = epoch_millis_to_timestamp(ms)
    elif _DECIMAL.fullmatch(t):
        p, s = map(int, _DECIMAL.fullmatch(t).groups())
        value = truncate_decimal(text, p, s)
    else:
        raise ValueError(f"unsupported column type {t}")
    return value, text.isNotNull() & value.isNull()


def classify(records: DataFrame, spec: TableSpec, text_col: str, paths: Sequence[str] | None = None) -> DataFrame:
    """Every input row plus the spec's typed columns, `_status` (blank,
    rejected or accepted) and `_reason`, a short text naming the first problem
    of a rejected record.  Typed columns are NULL unless the row is accepted.
    `paths`, if given, holds one JSON path per column of the spec, such as
    ``$.user.name[0]``.

    The text is parsed once per row: one projection holds the parse and one
    struct of every field as text.  The classified row is emitted through a
    generator, so later filters on `_status` stay above it and cannot copy the
    parse into each filtered expression.
    """
    text = F.col(text_col)
    mark = F.sha2(text, 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    keep = list(records.columns)
    variant = F.col("_parsed")
    if paths is None:
        fields = ", ".join(f"`{c.name}`: string" for c in spec.columns)
        raw = F.try_variant_get(variant, "$[0]", f"struct<{fields}>")
    elif len(paths) == len(spec.columns):
        places = [f"$[0]{path.removeprefix('$')}" for path in paths]
        raw = F.struct(*[F.try_variant_get(variant, p, "string").alias(c.name) for p, c in zip(places, spec.columns, strict=True)])
    else:
        raise ValueError(f"{len(paths)} paths for the {len(spec.columns)} columns of {spec.name}")
    # The text cannot hold its own hash, so a hash in second place ends an array of two.
    single = (F.try_variant_get(variant, "$[1]", "string") == mark) & text.rlike(r"^\s*[{]")
    staged = records.withColumn("_parsed", parsed).select(
        *keep, text.rlike(r"^\s*$").alias("_blank"), single.alias("_single"), raw.alias("_raw")
    )

    typed = staged.select(
        *keep,
        "_blank",
        "_single",
        *[e for col in spec.columns for e in _typed_and_flag(col)],
    )

    reason = F.when(F.col("_blank"), F.lit(None).cast("string")).when(
        ~F.coalesce(F.col("_single"), F.lit(False)), F.lit("not exactly one JSON object without repeated keys")
    )
    for col in spec.columns:
        reason = reason.when(F.col(f"_bad_{col.name}"), F.lit(f"value of {col.name} does not convert to its type"))
    with_reason = typed.select(*keep, "_blank", *spec.column_names, reason.alias("_reason"))

    accepted = ~F.col("_blank") & F.col("_reason").isNull()
    status = F.when(F.col("_blank"), F.lit(BLANK)).when(F.col("_reason").isNotNull(), F.lit(REJECTED)).otherwise(
        F.lit(ACCEPTED)
    )
    row = F.struct(
        *[F.when(accepted, F.col(c)).alias(c) for c in spec.column_names],
        status.alias("_status"),
        F.col("_reason"),
    )
    return with_reason.select(*keep, F.inline(F.array(row)))


def _typed_and_flag(col: ColumnSpec) -> list[Column]:
    value, failed = _convert(F.col("_raw")[col.name], col)
    return [value.alias(col.name), failed.alias(f"_bad_{col.name}")]


def accepted_rows(classified: DataFrame, spec: TableSpec) -> DataFrame:
    return classified.where(F.col("_status") == ACCEPTED).select(*spec.column_names)


def rejected_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.where(F.col("_status") == REJECTED).select(*columns, F.col("_reason").alias("reason"))


def fail_on_reject(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted rows, made to fail the job that evaluates them if any record
    is rejected: the strict load writes either everything or nothing.

    The guard lives inside every output column and no filter follows it, so
    the optimizer cannot drop rejected rows before the guard sees them.
    """
    rejected = F.col("_status") == REJECTED
    error = F.raise_error(F.concat(F.lit("load rejected a record: "), F.col("_reason")))
    return classified.where(F.col("_status") != BLANK).select(
        *[F.when(rejected, error).otherwise(F.col(c)).alias(c) for c in spec.column_names]
    )


# --- the activity log -------------------------------------------------------


def classify_log_lines(lines: DataFrame, paths: Sequence[str] | None = None) -> DataFrame:
    """log lines (path, line_no, line) classified by the staging_events rules."""
    return classify(lines, STAGING_EVENTS, "line", paths)


def load_staging_events(lines: DataFrame) -> DataFrame:
    """Typed staging_events rows of the accepted log lines, repeats kept."""
    return accepted_rows(classify_log_lines(lines), STAGING_EVENTS)


def event_load_errors(lines: DataFrame) -> DataFrame:
    """Rejected log lines with their location, text and the first problem."""
    return rejected_rows(classify_log_lines(lines), ["path", "line_no", "line"])


# --- the song catalogue -----------------------------------------------------


def classify_song_files(files: DataFrame) -> DataFrame:
    """song files (path, body) classified by the staging_songs rules."""
    return classify(files, STAGING_SONGS, "body")


def load_staging_songs(files: DataFrame) -> DataFrame:
    return accepted_rows(classify_song_files(files), STAGING_SONGS)


def song_load_errors(files: DataFrame) -> DataFrame:
    return rejected_rows(classify_song_files(files), ["path", "body"])


def parsed_once(classified: DataFrame, texts: Sequence[str], folder: str, blanks: bool = False) -> DataFrame:
    """Parse now, store the records in the new `folder`, split by status, and read them
    from there.  Only rejected ones keep the columns `texts`, and blank ones are left
    out unless `blanks` is set."""
    status = F.col("_status")
    kept = (classified if blanks else classified.where(status != BLANK)).select(*[F.when(status == REJECTED, F.col(c)).alias(c) if c in texts else c for c in classified.columns])
    kept.write.partitionBy("_status").parquet(folder)
    return classified.sparkSession.read.schema(kept.schema).parquet(folder)
