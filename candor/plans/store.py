"""Write-once tables keyed by run: the outbox, ledger appends, job status and run snapshots.

Each key (a run ID) owns a folder of attempts. An attempt counts once Spark has written its
``_SUCCESS`` marker, which happens only after every task has committed; a crashed write leaves an
attempt without the marker, which readers ignore and a retry never reuses. Nothing is deleted, so
a retry cannot lose rows that another reader already saw.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class AttemptStore:
    """Attempts of one table under ``base/key=<key>/attempt=<n>``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _key_dir(self, key: str) -> str:
        return f"{self.base}/key={key}"

    def _attempts(self, key: str) -> list[str]:
        hpath, fs = hadoop_fs(self.spark, self._key_dir(key))
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())

    def committed(self, key: str) -> str | None:
        """Path of the first complete attempt of ``key``, if any."""
        for path in self._attempts(key):
            marker, fs = hadoop_fs(self.spark, f"{path}/_SUCCESS")
            if fs.exists(marker):
                return path
        return None

    def _named(self) -> list[str]:
        """Keys that have any attempt, complete or not."""
        hpath, fs = hadoop_fs(self.spark, self.base)
        if not fs.exists(hpath):
            return []
        names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
        return [n[len("key="):] for n in names if n.startswith("key=")]

    def keys(self, after: str = "") -> list[str]:
        """Keys later than ``after`` that have a complete attempt."""
        return [k for k in self._named() if k > after and self.committed(k) is not None]

    def latest(self, upto: str | None = None) -> str | None:
        """The last key, not later than ``upto``, that has a complete attempt."""
        return next((k for k in reversed(self._named()) if (upto is None or k <= upto) and self.committed(k) is not None), None)

    def write(self, df: DataFrame, key: str, partition_by: str | None = None) -> str:
        """Write ``df`` as a new attempt of ``key`` and return its path once complete."""
        path = f"{self._key_dir(key)}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
        return path

    def read(self, key: str) -> DataFrame | None:
        path = self.committed(key)
        return self.spark.read.parquet(path) if path else None

    def ensure(self, key: str, build) -> DataFrame:
        """Read the committed attempt of ``key``, writing ``build()`` first when there is none."""
        if self.committed(key) is None:
            self.write(build(), key)
        return self.read(key)


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files below ``paths`` (name, length, modification time).

    Tables derived from inputs are stored under this digest, so a derived table is reused only
    while its inputs are unchanged and is rebuilt as soon as a file is added or replaced.
    """
    digest = hashlib.sha1()
    for path in paths:
        hpath, fs = hadoop_fs(spark, path)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            f = files.next()
            entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:16]
