"""Token counts kept up to date by signed deltas.

Totals per source, language and tokenizer version are sums, so a batch of changes only has to add its
deltas: a new document adds its tokens, a deleted one takes them back, and a revised one does both. Each
batch is stored once under its ID; committing it again changes nothing, and a batch that was stopped
half-way leaves nothing that a reader counts, until it or the next batch completes it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.plans.store import AttemptStore

# How the vocabularies of byte-level rank files expect a text to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")


def load_encoding(path: str) -> tiktoken.Encoding:
    """A tokenizer from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_count(texts: Column, vocabulary: str) -> Column:
    """Tokens of each whole text; null has none. Every worker must find ``vocabulary`` under its path."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            yield pa.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in batch], pa.int64())

    return count(texts)


class TokenRollup:
    """The stored batches of one rollup, below ``folder`` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.entries = AttemptStore(spark, f"{folder}/entries")
        self.deltas = AttemptStore(spark, f"{folder}/deltas")

    def _read(self, store: AttemptStore, schema: str) -> DataFrame:
        paths = [store.committed(key) for key in store.keys()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, batch_id: str, changed: DataFrame, vocabulary: str, deleted: DataFrame | None = None) -> None:
        """Add one batch: documents that are new or revised (``doc_id``, ``text``, ``source``, ``lang``) and
        keys (``doc_id``) of deleted ones.

        Of rows with the same ``doc_id`` in a batch, the one with the most tokens counts, then the first
        by source and language. Rows without a ``doc_id`` are left out, and so are deletes of unknown keys.
        """
        # A batch that was stopped after its entries counts from now on, since this one builds on them.
        for earlier in self.entries.keys():
            self._add_deltas(earlier)
        if self.deltas.committed(batch_id):
            return
        if not self.entries.committed(batch_id):
            key = F.col("doc_id").cast("string")
            rows = changed.select(key.alias("doc_id"), "source", "lang", F.lit(os.path.basename(vocabulary)).alias("tokenizer"),
                                  token_count(F.col("text"), vocabulary).alias("tokens")).filter("doc_id is not null")
            best = F.max(F.struct("tokens", "source", "lang", "tokenizer"))
            new = rows.groupBy("doc_id").agg(best.alias("b")).select("doc_id", "b.source", "b.lang", "b.tokenizer", "b.tokens", F.lit(1).cast("long").alias("docs"))
            past = self._read(self.entries, "doc_id string, source string, lang string, tokenizer string, tokens long, docs long")
            if self.entries.keys():
                touched = changed.select(key.alias("doc_id"))
                touched = touched if deleted is None else touched.union(deleted.select(key.alias("doc_id")))
                old = (past.join(touched, "doc_id", "left_semi").groupBy("doc_id", *GROUP)
                       .agg(F.sum("tokens").alias("tokens"), F.sum("docs").alias("docs")).filter("docs <> 0"))
                new = new.union(old.select("doc_id", *GROUP, -F.col("tokens"), -F.col("docs")))
            self.entries.write(new, batch_id)
        self._add_deltas(batch_id)

    def _add_deltas(self, batch_id: str) -> None:
        if self.deltas.committed(batch_id):
            return
        entries = self.spark.read.parquet(self.entries.committed(batch_id))
        self.deltas.write(entries.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")), batch_id)

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer, from the batches' deltas."""
        deltas = self._read(self.deltas, "source string, lang string, tokenizer string, docs long, tokens long")
        return deltas.groupBy(*GROUP).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens")).filter("n_docs <> 0")
