"""The compacted ledger as a table that each run updates in place, without rewriting what it doesn't touch.

Pairs lie in a fixed number of buckets by posting. A merge reads and rewrites only the buckets of the postings it
names. A manifest lists each bucket's current folder and the batches merged so far; it is written after the files, so
a merge counts as a whole or not at all, and readers always see one manifest. Nothing is deleted: readers of an
older manifest keep their files. One writer at a time is assumed, as for runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.operators.ledger import PAIR_SCHEMA, compacted, fold_pairs, pairs_of
from candor.plans.store import AttemptStore

BUCKETS = 64
_MANIFEST_SCHEMA = "batch string, bucket int, folder string"


class Manifest(NamedTuple):
    """The table's state: its version, the folder of each bucket that has pairs, and the merged batches."""

    version: int
    folders: dict[int, str]
    batches: set[str]


class LedgerTable:
    """A compacted ledger below ``folder``. The number of buckets must stay the same for the table's life."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.files = AttemptStore(spark, f"{folder}/files")
        self.manifests = AttemptStore(spark, f"{folder}/manifests")

    def manifest(self) -> Manifest:
        """The newest complete manifest; its rows number the buckets and the merged batches."""
        versions = self.manifests.keys()
        if not versions:
            return Manifest(0, {}, set())
        rows = self.manifests.read(versions[-1]).collect()
        return Manifest(int(versions[-1]), {r.bucket: r.folder for r in rows if r.batch is None}, {r.batch for r in rows if r.batch is not None})

    def _pairs(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], PAIR_SCHEMA)
        return self.spark.read.schema(PAIR_SCHEMA).parquet(*folders)

    def merge(self, batch: str, rows: DataFrame) -> None:
        """Add ledger rows (job_id, recommend_at, candidate_id decoded). A batch merged before changes nothing."""
        now = self.manifest()
        if batch in now.batches:
            return
        bucket = F.pmod(F.xxhash64("job_id"), F.lit(self.buckets)).cast("int")
        touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
        current = self._pairs([now.folders[b] for b in touched if b in now.folders])
        folded = fold_pairs(current.unionByName(pairs_of(rows))).withColumn("bucket", bucket)
        # Rebalancing gives each bucket few files, and a bucket with a very large posting several of equal size.
        key = f"{now.version + 1:08d}"
        path = self.files.write(folded.hint("rebalance", "bucket"), key, partition_by="bucket")
        folders = now.folders | {b: f"{path}/bucket={b}" for b in touched}
        entries = [(None, b, folder) for b, folder in sorted(folders.items())] + [(b, None, None) for b in sorted(now.batches | {batch})]
        self.manifests.write(self.spark.createDataFrame(entries, _MANIFEST_SCHEMA).coalesce(1), key)

    def read(self) -> DataFrame:
        """One row per pair, as ``operators.ledger.compact`` gives it for all merged rows together."""
        return compacted(self._pairs(list(self.manifest().folders.values())))
