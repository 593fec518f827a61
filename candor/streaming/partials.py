"""Idempotent streaming sinks: each micro-batch writes a partial aggregate under its batch ID.

Structured Streaming's checkpoint gives every micro-batch a stable ID and replays an unfinished one
with the same rows after a restart. The sink writes the batch's partial aggregate under that ID
only if no complete attempt exists, so a replay adds nothing; readers fold all partials with an
order-independent combine, so arrival order and late rows do not change the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candor.plans.store import AttemptStore, hadoop_fs
from candor.sources.tables import table_path


class PartialTable:
    """A stream's state as per-batch partial aggregates plus periodic folded snapshots.

    ``fold`` re-aggregates any set of partial rows into one partial row per key (so it must be
    associative and order-independent). Every ``fold_every`` batches the partials written so far are
    folded into a snapshot; the current state is the latest snapshot folded with the partials of
    later batches, so reads stay bounded however long the stream runs.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str,
                 fold: Callable[[DataFrame], DataFrame], fold_every: int = 8):
        self.spark = spark
        self.partials = AttemptStore(spark, f"{folder}/partials")
        self.snapshots = AttemptStore(spark, f"{folder}/snapshots")
        self.checkpoint = f"{folder}/checkpoint"
        self.schema = schema
        self.fold = fold
        self.fold_every = fold_every

    def write_batch(self, partial: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if self.partials.committed(key) is None:
            self.partials.write(partial, key)
        if (batch_id + 1) % self.fold_every == 0 and self.snapshots.committed(key) is None:
            self.snapshots.write(self.fold(self._rows(batch_id)), key)

    def _rows(self, upto: int | None = None) -> DataFrame:
        """The latest snapshot at or before ``upto`` and the partials after it, unfolded."""
        last = None if upto is None else f"{upto:012d}"
        base = self.snapshots.latest(last)
        frames = [self.snapshots.read(base)] if base else []
        frames += [self.partials.read(k) for k in self.partials.keys(after=base or "") if last is None or k <= last]
        out = self.spark.createDataFrame([], self.schema)
        for frame in frames:
            out = out.unionByName(frame)
        return out

    def current(self) -> DataFrame:
        """The folded state after every batch written so far."""
        return self.fold(self._rows())


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of its files, with the schema of the table."""
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    hpath, fs = hadoop_fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def run_to_end(stream: DataFrame, table: PartialTable, partial: Callable[[DataFrame], DataFrame]) -> None:
    """Process everything available in ``stream`` into ``table``, then stop."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(partial(batch), batch_id)

    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", table.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
