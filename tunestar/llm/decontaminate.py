"""Benchmark decontamination with a positional inverted index.

The benchmark's texts are cut into phrases of `width` consecutive words (a
shorter text is one phrase).  The training texts are indexed by position: for a
word, the documents and places that hold it.  A phrase is searched from its
rarest words: their position lists, each shifted by the word's place in the
phrase, are intersected, and what is left is compared with the whole phrase.  So
the index only needs the lists of each phrase's rarest words, whatever the size
of the vocabulary.  The same lists give the proximity matches: places where a
phrase's two rarest words stand close together, as in a reworded copy.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tunestar.llm.stored import small_or_shuffled, stored
from tunestar.llm.words import plain_words

def phrases(items: DataFrame, width: int) -> DataFrame:
    """phrase_id, words, items: distinct phrases, with the ids of the items that hold each."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    starts = words.where(F.size("words") > 0).select("item_id", "words", F.explode(places).alias("start"))
    windows = starts.select("item_id", F.slice("words", F.col("start"), width).alias("words"))
    return (
        windows.groupBy("words").agg(F.collect_set("item_id").alias("items")).withColumn("phrase_id", F.xxhash64("words"))
    )


def word_places(docs: DataFrame, words: DataFrame, context: int) -> DataFrame:
    """The index: word, key, place and `around`, the document's words from
    `context` before to `context` after the place.  `docs` has key and words."""
    held = docs.select("key", "words", F.posexplode("words").alias("place", "word")).join(words, "word")
    start = F.greatest(F.col("place") - context, F.lit(0))
    around = F.slice("words", start + 1, F.col("place") - start + context + 1)
    return held.select("word", "key", "place", around.alias("around"), (F.col("place") - start).alias("before"))


def rarest_words(wanted: DataFrame, docs: DataFrame, per_phrase: int) -> DataFrame:
    """phrase_id, rank, word, offset: each phrase's rarest distinct words by their
    number of places in the documents, and where in the phrase each first stands."""
    each = wanted.select("phrase_id", F.posexplode("words").alias("offset", "word")).groupBy("phrase_id", "word").agg(
        F.min("offset").alias("offset")
    )
    vocabulary = small_or_shuffled(stored(each.select("word").distinct(), "phrase-words"))
    places = docs.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").count()
    rank = F.row_number().over(Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "word"))
    return each.join(places, "word", "left").withColumn("rank", rank).where(F.col("rank") <= per_phrase)


class Index(NamedTuple):
    """What a search reads: the phrases, their rarest words by rank, and these words' places."""

    phrases: DataFrame
    terms: DataFrame
    places: DataFrame


def build_index(docs: DataFrame, wanted: DataFrame, context: int, rare: int = 2) -> Index:
    """The index of `docs` (key and words) for `wanted`, what `phrases` returns.

    Places know `context` words on both sides: one less than the longest phrase for
    `exact_matches`, the greatest distance for `proximity_matches`.
    """
    wanted = stored(wanted, "phrases")
    terms = stored(rarest_words(wanted, docs, rare), "rare-words")
    places = word_places(docs, small_or_shuffled(terms.select("word").distinct()), context)
    return Index(wanted, terms, stored(places, "word-places"))


def exact_matches(index: Index, rare: int = 2) -> DataFrame:
    """key, first, last, items: every place where a phrase stands in a document."""
    wanted, terms, places = index

    def shifted(rank: int) -> DataFrame:
        """Where a phrase would start, judged by its word of the given rank."""
        listed = places.join(terms.where(F.col("rank") == rank), "word")
        return listed.withColumn("start", F.col("place") - F.col("offset")).where("start >= 0")

    starts = shifted(1).select("phrase_id", "key", "start", "around", (F.col("before") - F.col("offset")).alias("at"))
    single = terms.groupBy("phrase_id").agg(F.max("rank").alias("ranks"))
    for rank in range(2, rare + 1):
        # Phrases with fewer distinct words have no list of this rank.
        also = shifted(rank).select("phrase_id", "key", "start", F.lit(True).alias("met"))
        starts = (
            starts.join(also, ["phrase_id", "key", "start"], "left")
            .join(single, "phrase_id")
            .where(F.col("met") | (F.col("ranks") < rank))
            .drop("met", "ranks")
        )
    found = starts.where("at >= 0").join(wanted, "phrase_id")
    same = F.slice("around", F.col("at") + 1, F.size("words")) == F.col("words")
    return found.where(same).select(
        "key", F.col("start").alias("first"), (F.col("start") + F.size("words") - 1).alias("last"), "items"
    )


def proximity_matches(index: Index) -> DataFrame:
    """key, place: where the rarest word of a phrase stands with the phrase's second
    rarest word among the words that the index keeps around it, on either side.

    A phrase of one distinct word matches wherever the word stands.  Each place is
    returned once, however many phrases match there.
    """
    second = F.when(F.col("rank") == 2, F.col("word"))
    pairs = index.terms.groupBy("phrase_id").agg(F.max(F.when(F.col("rank") == 1, F.col("word"))).alias("word"), F.max(second).alias("second"))
    # One row per word, so that a word of many phrases doesn't multiply its places.
    partners = pairs.groupBy("word").agg(F.collect_set("second").alias("partners"), F.bool_or(F.col("second").isNull()).alias("alone"))
    close = index.places.join(small_or_shuffled(stored(partners, "word-partners")), "word").where(F.col("alone") | F.arrays_overlap("around", "partners"))
    return close.select("key", "place").distinct()


def covered_words(found: DataFrame) -> DataFrame:
    """key, n_hit, items: words inside any match, each counted once, and the
    distinct items found, per document."""
    before = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    places = found.groupBy("key", "first", "last").agg(F.flatten(F.collect_set("items")).alias("items"))
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    new = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, reached), F.lit(0))
    return places.withColumn("new", new).groupBy("key").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when benchmark phrases cover 5 % of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_hit (words inside an
    occurrence of a benchmark phrase), items (the ids of the items found, as
    sorted text), contaminated, and n_near: places where a phrase's two rarest words
    stand less than `width` words apart, which finds reworded phrases as well but
    doesn't count as contamination.

    Words are plain words, A-Z lower-cased.  NULL and empty texts have no words;
    items without words are never found.  Repeated rows get equal results.
    Other columns are not read.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), plain_words(F.col("text")).alias("words"))
    index = build_index(keyed.select("key", "words"), phrases(items, width), width - 1)
    hits = covered_words(exact_matches(index))
    close = proximity_matches(index).groupBy("key").agg(F.count("place").alias("n_near"))
    counted = keyed.select("doc_id", "key", F.size("words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(hits.join(close, "key", "full"), "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        contaminated(n_hit, F.col("n_words")).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """The rows of `docs`, all columns unchanged, that aren't contaminated."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), plain_words(F.col("text")).alias("words"))
    hits = covered_words(exact_matches(build_index(keyed, phrases(items, width), width - 1)))
    sizes = keyed.select("key", F.size("words").alias("n_words")).join(hits, "key")
    bad = small_or_shuffled(stored(sizes.where(contaminated(F.col("n_hit"), F.col("n_words"))).select("key").distinct(), "contaminated"))
    return docs.join(bad, F.xxhash64(docs.doc_id, docs.text) == bad.key, "left_anti")
