"""Shuffle a table of any size into shards, in two passes.

The first pass scatters the rows by a seeded hash into buckets that each fit into a task's memory. The
second puts each bucket into random order (a Fisher-Yates shuffle) and writes it. The shuffled buckets, one
after the other, are a random order of the whole table, which is cut into shards of equal length.

Rows are hashed by key and text, so rows of one key spread unless they also share their text. The same rows,
seed and bucket size give the same shards again; only rows equal in key and text may change places. Null keys
and null texts are values like any other. An empty table gives empty shards.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candor.session import checkpoint_root

BUCKET_BYTES = 32 << 20


def shuffle_order(n: int, seed: int, bucket: int) -> np.ndarray:
    """A random order of ``n`` rows that depends only on its arguments."""
    order = np.arange(n)
    np.random.default_rng([seed, bucket]).shuffle(order)  # numpy's shuffle is Fisher-Yates
    return order


def _bucket_starts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many rows stand before each bucket, and after the last: 8 bytes for each bucket."""
    counts = hashed.groupBy("bucket").agg(F.count("*").alias("n")).toArrow()
    rows = np.zeros(buckets + 1, np.int64)
    rows[counts["bucket"].to_numpy() + 1] = counts["n"].to_numpy()
    return np.cumsum(rows)


def write_shards(docs: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id", text: str = "text",
                 bucket_bytes: int = BUCKET_BYTES, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as ``n_shards`` shards in random order and read them back.

    Adds ``shard`` (from 0; their numbers of rows differ by one at most) and ``slot``, the row's place in its
    shard from 0. Columns of these names are replaced, all others stay.
    ``folder`` gets one folder per shard, whose files hold slots in order; by default a new one below
    ``spark.checkpoint.dir``.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    own = "_" * max(map(len, docs.columns))
    hash_column, bucket_column = f"hash{own}", f"bucket{own}"  # longer than any column of the table
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("bytes")).first()["bytes"]
    buckets = -(-(size or 1) // bucket_bytes)
    spread = F.xxhash64(F.lit(seed), key, text)
    hashed = docs.withColumns({hash_column: spread, bucket_column: F.pmod(spread, F.lit(buckets))})
    starts = _bucket_starts(hashed.select(F.col(bucket_column).alias("bucket")), buckets)
    # Shard s holds the places from s * rows / n_shards up to those of the next one.
    cuts = np.array([s * int(starts[-1]) // n_shards for s in range(n_shards + 1)])

    def shuffled(bucket: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        number = bucket[0].as_py()
        by_hash = np.argsort(rows[hash_column].to_numpy(), kind="stable")
        rows = rows.drop_columns([hash_column, bucket_column]).take(pa.array(by_hash[shuffle_order(len(by_hash), seed, number)]))
        place = starts[number] + np.arange(len(by_hash))
        shard = np.searchsorted(cuts, place, "right") - 1
        return rows.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(place - cuts[shard]))

    schema = StructType(docs.schema.fields).add("shard", "integer").add("slot", "long")
    folder = folder or f"{checkpoint_root(spark)}/shards/{uuid.uuid4().hex}"
    # One task per bucket, whatever the session's number of shuffle partitions.
    whole = hashed.repartition(buckets, bucket_column).groupBy(bucket_column).applyInArrow(shuffled, schema)
    whole.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
