"""When the recommender kept failing for a posting, and when it answered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.sources.responses import decode_replies


def failed_stretches(replies: DataFrame) -> DataFrame:
    """One row per longest run of consecutive failed replies of a posting, in order of receipt.

    ``recovered_at`` is when the next reply, a usable one, came; null if none came yet.
    """
    status = decode_replies(replies).select("job_global_id", "response_id", "received_at", F.col("reason").isNotNull().alias("failed"))
    so_far = Window.partitionBy("job_global_id").orderBy("received_at", "response_id").rowsBetween(Window.unboundedPreceding, 0)
    # All replies after one usable reply, up to and including the next one, have the same number of usable ones before them.
    answered = F.count_if(~F.col("failed")).over(so_far) - F.when(F.col("failed"), 0).otherwise(1)
    order = F.struct("received_at", "response_id")
    stretches = status.withColumn("answered", answered).groupBy("job_global_id", "answered").agg(
        F.min(F.when(F.col("failed"), order)).alias("first"), F.max(F.when(F.col("failed"), order)).alias("last"),
        F.count_if("failed").alias("n_failed"), F.max(F.when(~F.col("failed"), F.col("received_at"))).alias("recovered_at"))
    return stretches.filter("n_failed > 0").select(
        F.col("first.response_id").alias("first_response_id"), "job_global_id", F.col("first.received_at").alias("first_failed_at"),
        F.col("last.received_at").alias("last_failed_at"), "n_failed", "recovered_at")
