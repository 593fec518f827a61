"""Which request sheet was in force when a past recommendation was sent, and in whose name it went out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTING = ["doc_id", "sent_by", "name", "cc"]


def routing_as_of(sent: DataFrame, config_rows: DataFrame) -> DataFrame:
    """``sent`` (job_global_id, recommend_at, ...) with the routing of the newest sheet that asked for the posting by then.

    ``config_rows`` are the keyed rows of valid sheets; within a sheet a posting's last row counts. Rows sent before
    any sheet asked for their posting stay, with null routing.

    The days on which a posting was sent are put in order among its sheets, and each takes the last sheet before it.
    Only distinct days are ordered, so a posting with very many ledger rows costs no more than any other there.
    """
    asked = config_rows.filter("job_global_id is not null and fetched_at is not null").groupBy("job_global_id", "fetched_at", "doc_id").agg(
        F.max_by(F.struct("doc_id", "sent_by", "name", "cc"), "row_no").alias("routing"))
    days = sent.select("job_global_id", "recommend_at").filter("job_global_id is not null and recommend_at is not null").distinct()
    none = F.lit(None)
    events = asked.select("job_global_id", F.to_date("fetched_at").alias("day"), F.lit(0).alias("kind"), "fetched_at", "doc_id", "routing").unionByName(
        days.select("job_global_id", F.col("recommend_at").alias("day"), F.lit(1).alias("kind"), none.cast("timestamp_ntz").alias("fetched_at"),
                    none.cast("long").alias("doc_id"), none.cast(asked.schema["routing"].dataType).alias("routing")))
    # A sheet fetched at any time of a day counts for that day.
    so_far = Window.partitionBy("job_global_id").orderBy("day", "kind", "fetched_at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    in_force = events.withColumn("routing", F.last("routing", ignorenulls=True).over(so_far)).filter("kind = 1 and routing is not null") \
        .select("job_global_id", F.col("day").alias("recommend_at"), "routing")
    return sent.join(in_force, ["job_global_id", "recommend_at"], "left").select(*sent.columns, *[f"routing.{c}" for c in ROUTING])
