"""The corpus operators as jobs over an input folder: each takes ``(spark, root)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.llm import decontamination, language, language_model, mixing, near_duplicates, quality_rules, repeats, secret_scan, sharding, token_rollup, toxicity
from candor.session import checkpoint_root
from candor.sources.tables import read_table


def _remainder(modulus: int) -> Column:
    """Of the key's CRC-32: splits documents into learning and held-out parts."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents", ["doc_id", "text"]))
    failed = ~quality_rules.passes(quality_rules.BASE_POLICY)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), quality_rules.passes(quality_rules.DEFAULT_POLICY).alias("kept"),
                         "fail_bits", "n_lines", "n_capitals")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts per kind, a digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), secret_scan.learn_words(docs)).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in secret_scan.BASE_KINDS],
                        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"), count("guess"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    return mixing.mix(read_table(spark, root, "documents", ["doc_id", "text", "source"]))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", _remainder(4) == 2)
    dictionaries = language.learn_dictionaries(docs.filter(~F.col("held_out")))
    judged = docs.select("doc_id", "held_out", language.identify(F.col("text"), dictionaries).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                         F.col("found.rejected").alias("rejected"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, root, "documents", ["doc_id", "text"]))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document contains benchmark items, and which."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = decontamination.find_items(docs, read_table(spark, root, "benchmark"))
    items = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"))
    return docs.select("doc_id").join(items, "doc_id", "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), "item_ids", "similarity")


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document.

    Labels grade a document 0 if it is not toxic, 1 if it is toxic but otherwise of good quality, and 2
    if it is toxic and of bad quality.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels").select("doc_id", F.expr("toxic * (2 - quality)").alias("grade"))
    model = toxicity.learn_severity(docs.join(labels, "doc_id"))
    judged = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("found"))
    return judged.select("doc_id", F.col("found.toxic").alias("toxic"), F.col("found.severity").alias("severity"), F.col("found.grade").alias("grade"))


def token_totals(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens per source, language and tokenizer after all documents were committed to a new rollup.

    ``vocabulary`` is a rank file; by default the 50k byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rollup = token_rollup.TokenRollup(spark, f"{checkpoint_root(spark)}/token_rollups/{uuid.uuid4().hex}")
    rollup.commit("all-documents", read_table(spark, root, "documents", ["doc_id", "text", "source", "lang"]), path)
    return rollup.totals()


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).withColumn("held_out", _remainder(7) == 2)
    model = language_model.train(docs.filter(~F.col("held_out")))
    judged = docs.select("doc_id", "held_out", language_model.score(F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                         "found.base_score", "found.score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages that occurred earlier in the corpus."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = repeats.remove_repeats(docs)
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lands when all are shuffled into 16 shards of equal length."""
    shards = sharding.write_shards(read_table(spark, root, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
