"""Send times: one message every ``interval`` seconds, postings in sheet order, then by rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_INTERVAL_SECONDS = 10


def send_schedule(recs: DataFrame, job_config: DataFrame, start: str,
                  interval: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Add ``seq`` (1-based position over the whole run) and ``send_at`` to recommendation rows.

    Messages are counted per posting and per sheet. A posting's offset is the messages of earlier sheets
    plus those of earlier postings of its own sheet, so the only unpartitioned window runs over one row per
    sheet. Each message's slot is its posting's offset plus its rank.
    """
    per_job = recs.groupBy("job_global_id").agg(F.count("*").alias("n_messages")) \
        .join(job_config.select("job_global_id", "first_doc_id", "first_row_no"), "job_global_id")
    in_sheet = Window.partitionBy("first_doc_id").orderBy("first_row_no", "job_global_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = per_job.select("job_global_id", "first_doc_id", "n_messages", F.sum("n_messages").over(in_sheet).alias("so_far"))
    sheets = placed.groupBy(F.col("first_doc_id").alias("sheet")).agg(F.sum("n_messages").alias("n_sheet"))
    earlier = F.sum("n_sheet").over(Window.orderBy("sheet").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_sheet")
    offsets = placed.join(sheets.select("sheet", earlier.alias("earlier")), F.col("first_doc_id").eqNullSafe(F.col("sheet"))) \
        .select("job_global_id", (F.col("earlier") + F.col("so_far") - F.col("n_messages")).alias("offset"))
    seq = (F.col("offset") + F.col("rec_rank")).cast("bigint")
    out = recs.join(offsets, "job_global_id").withColumn("seq", seq)
    send_at = F.timestamp_add("SECOND", (F.col("seq") - 1) * F.lit(interval),
                              F.to_timestamp_ntz(F.lit(start)))
    return out.withColumn("send_at", send_at).drop("offset")
