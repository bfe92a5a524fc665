"""Document quality rules as a short-circuit cascade.

Every rule is a boolean expression over a document's text.  Before a run, each
rule's cost (seconds per row) and selectivity (share of rows it rejects) are
measured on a small sample, and the rules are ordered by rejections per second.
The verdict is one CASE expression in that order: a row stops at the first rule
that rejects it, so dear rules only see what the cheap ones let through.  The
order changes the time a run takes, never its verdict.

NULL and blank texts have no words and are rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.words import let, spaced_words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """`rejects` builds the test from a document's measures (see `measures`)."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("symbols", lambda m: m["n_symbols"] * 4 > m["n_words"]),
    Rule("exclamations", lambda m: m["n_exclamations"] * 2 > m["n_words"]),
    Rule("capitals", lambda m: m["n_capitals"] * 2 > m["n_chars"]),
    Rule("repetition", lambda m: m["n_repeat_words"] * 2 > m["n_words"]),
)


def symbol_count(text: Column) -> Column:
    """Characters of `#*$%&|<>` in the text."""
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside a `width`-word window whose words occur as a window twice or
    more in the document, the first occurrence included.

    Each window becomes its hash and its position.  In sorted order equal windows
    are then neighbours.  Overlapping windows count each word once.
    """

    def covered(w: Column) -> Column:
        def keyed(word: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(word, *[F.get(w, i + k) for k in range(1, width)]).alias("hash"), i.alias("at"))

        def repeated(keys: Column) -> Column:
            def shared(x: Column, i: Column) -> Column:
                return (x["hash"] == F.get(keys, i + 1)["hash"]) | (x["hash"] == F.get(keys, i - 1)["hash"])

            return F.sort_array(F.transform(F.filter(keys, shared), lambda x: x["at"]))

        def count(starts: Column) -> Column:
            steps = F.transform(starts, lambda p, i: F.least(F.lit(width), F.get(starts, i + 1) - p))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        windows = F.slice(F.transform(w, keyed), 1, F.greatest(F.size(w) - (width - 1), F.lit(0)))
        return let(F.sort_array(windows), lambda keys: let(repeated(keys), count))

    return let(words, covered)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What rules can ask about a document, each an expression that is only
    evaluated where a rule or a report uses it."""
    return {
        "n_words": F.size(words),
        "n_chars": F.char_length(text),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": symbol_count(text),
        "n_exclamations": F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit(""))),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
    }


def cascade(rules: Sequence[Rule], of: dict[str, Column]) -> Column:
    """True unless a rule rejects; later rules are not evaluated once one does."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects(of), F.lit(False))
    return verdict.otherwise(F.lit(True))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", sample_rows: int = 400) -> list[Rule]:
    """`rules` by rejections per second, measured on up to `sample_rows` rows."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    sample = docs.select(text.alias("text"), spaced_words(text).alias("words")).limit(sample_rows).persist()
    of = measures(F.col("text"), F.col("words"))
    try:
        total = max(sample.count(), 1)
        gain = {}
        for rule in rules:
            test = sample.agg(F.count_if(rule.rejects(of)))
            test.collect()  # compiles the plan, so that the timed run measures the rule
            start = time.perf_counter()
            rejected = test.first()[0]
            gain[rule.name] = rejected / total / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether a text passes every rule, tried in the given order."""
    text = F.coalesce(text, F.lit(""))
    return let(spaced_words(text), lambda words: cascade(rules, measures(text, words)))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose text passes every rule.

    Repeated rows are judged alike and all kept or all dropped; an empty table
    stays empty.
    """
    return docs.where(passes(F.col(text_column), order_rules(docs, rules, text_column)))


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, `base_failed` (under 50 words, or over half of
    them in repeated three-word windows) and the cascade's verdict `kept`.

    NULL text counts as empty.  Columns other than doc_id and text are not read.
    """
    ordered = order_rules(docs, rules)
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = docs.select("doc_id", text.alias("text"), spaced_words(text).alias("words"))
    of = measures(F.col("text"), F.col("words"))
    measured = worded.select("doc_id", *[value.cast("long").alias(name) for name, value in of.items()])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & cascade(ordered, {name: F.col(name) for name in of})).alias("kept"),
    )
