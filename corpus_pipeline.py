"""Turn the table of documents into a training mix.

Five stages, each run on all rows that the one before it kept: drop documents that fail the quality
rules, keep one of each group of near-duplicates, drop documents that hold benchmark items, mask secrets,
and decide how many words the mix takes from each document. Every stage is written as Parquet below the
folder that ``spark.checkpoint.dir`` names and read again, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.llm import decontamination, mixing, near_duplicates, quality_rules, secret_scan
from candor.session import checkpoint_root
from candor.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the default quality policy."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    return near_duplicates.keep_first(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without benchmark items."""
    return decontamination.without_items(docs, read_table(spark, root, "benchmark"))


def masked_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew where one was found."""
    spans = "_secrets_" + "_" * max(map(len, docs.columns))
    found = docs.withColumn(spans, secret_scan.secret_spans(F.col("text"), secret_scan.learn_words(docs)))
    clean = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Words that the mix takes from each document, by its source's weight."""
    return mixing.mix(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("secrets", masked_secrets),
    ("mixing", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
