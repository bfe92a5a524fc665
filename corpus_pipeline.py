"""From raw documents to packed training sequences, in stages.

Each stage takes the documents its predecessor kept and returns the documents it
keeps, with the same columns; the last one returns the packed pieces.  Between
stages the documents are written as Parquet, so a lost executor repeats at most
one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import decontaminate, jaccard_join, packing, quality_rules, secret_scan
from tunestar.llm.jobs import default_tokenizer
from tunestar.session import new_workspace
from tunestar.sources.tables import read_dataset


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return jaccard_join.without_near_duplicates(docs)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the benchmark's phrases do not contaminate."""
    return decontaminate.without_contaminated(docs, read_dataset(spark, data_dir, "benchmark"))


def secrets_redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts redacted."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, placed in training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("decontamination", unseen_by_benchmark),
    ("secret scan", secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    folder = new_workspace(spark, "corpus-pipeline")
    docs = read_dataset(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
