"""One runnable job per operation, each `job(spark, data_dir) -> DataFrame`
over the document tables in `data_dir`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (
    conversation_repair,
    decontaminate,
    hard_negatives,
    jaccard_join,
    license_scan,
    merge_replay,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    site_style,
    substring_dedup,
    training_order,
)
from tunestar.session import new_workspace
from tunestar.sources.tables import read_dataset


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return jaccard_join.near_duplicates(read_dataset(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and the keep-or-drop verdict of every document."""
    return quality_rules.quality_report(read_dataset(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and license texts in every document."""
    return license_scan.scan(read_dataset(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word passages that occur elsewhere, as word
    counts and a fingerprint of the remaining text."""
    kept = substring_dedup.remove_repeats(read_dataset(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    overlap = decontaminate.benchmark_overlap(read_dataset(spark, data_dir, "documents"), read_dataset(spark, data_dir, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts by kind and lists of places."""
    found = secret_scan.scan(read_dataset(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    forms = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(forms), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 1,024 ids."""
    return packing.pack(read_dataset(spark, data_dir, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids written to shards in a shuffled training order;
    per slot its sequence, where its first id comes from, and a checksum."""
    path = new_workspace(spark, "training-order")
    layout = training_order.write_in_order(read_dataset(spark, data_dir, "documents"), path, default_tokenizer(), key=2718281828)
    records = training_order.read_in_order(spark, path, layout)
    return records.select("slot", "sequence", "doc_id", "start", F.crc32("ids").alias("ids_crc32"))


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    return site_style.extract_main_text(read_dataset(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document; 0.3 and more is predicted good."""
    docs = read_dataset(spark, data_dir, "documents")
    trees = quality_classifier.train(docs, read_dataset(spark, data_dir, "labels"))
    scored = quality_classifier.score_documents(docs, trees)
    return scored.select(
        "doc_id", quality_classifier.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as fingerprints."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = merge_replay.encode(read_dataset(spark, data_dir, "documents"), vocabulary)
    return merge_replay.decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation in a table of turns."""
    repair = conversation_repair.repair(conversations)
    prints = conversation_repair.fingerprints(repair.turns).withColumnRenamed("sha256", "repaired_sha256")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return repair.report.join(prints, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))


def hard_negatives_of_anchors(vectors: DataFrame) -> DataFrame:
    """Near misses for every fiftieth vector and each of its five nearest vectors of the same label."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
