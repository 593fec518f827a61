"""Landed recommender replies: status, list entries and candidate IDs.

A usable reply is HTTP 200 with a JSON object body whose ``recommended_users`` member, when present,
is an array of objects. A missing member means zero candidates. IDs are read from each entry's
``global_id`` member and kept when they are a non-empty string or a non-zero number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.functions.json_ids import parse_json_text, truthy_id, variant_type

def decode_replies(replies: DataFrame) -> DataFrame:
    """Per reply: response_id, doc_id, job_global_id, the entry array (or NULL) and the failure reason."""
    v = parse_json_text("body")
    member = F.variant_get(v, "$.recommended_users", "variant")
    arr = F.try_variant_get(v, "$.recommended_users", "array<variant>")
    bad_entry = F.exists(arr, lambda e: F.coalesce(variant_type(e) != "OBJECT", F.lit(True)))
    reason = (F.when(F.col("http_status") != 200, F.lit("http"))
              .when(F.coalesce(variant_type(v) != "OBJECT", F.lit(True)), F.lit("bad_json"))
              .when(member.isNotNull() & arr.isNull(), F.lit("bad_list"))
              .when(F.coalesce(bad_entry, F.lit(False)), F.lit("bad_entry")))
    usable_list = (F.col("http_status") == 200) & (variant_type(v) == "OBJECT")
    return replies.select("response_id", "doc_id", "job_global_id", "received_at",
                          F.when(usable_list, arr).alias("entries"), reason.alias("reason"))


def response_entries(replies: DataFrame) -> DataFrame:
    """Elements of every well-formed list (status 200, object body, array member), pos from 1."""
    d = decode_replies(replies).filter(F.col("entries").isNotNull())
    e = d.select("response_id", "job_global_id", F.posexplode("entries").alias("p", "e"))
    return e.select("response_id", "job_global_id", (F.col("p") + 1).cast("bigint").alias("pos"),
                    F.to_json("e").alias("entry"))


def response_candidates(replies: DataFrame) -> DataFrame:
    """Candidate IDs of every usable reply in reply order; falsy IDs dropped, repeats kept."""
    d = decode_replies(replies).filter(F.col("reason").isNull() & F.col("entries").isNotNull())
    e = d.select("response_id", "doc_id", "job_global_id", F.posexplode("entries").alias("p", "e"))
    e = e.select("response_id", "doc_id", "job_global_id", (F.col("p") + 1).cast("bigint").alias("pos"),
                 truthy_id(F.variant_get("e", "$.global_id", "variant")).alias("candidate_id"))
    return e.filter(F.col("candidate_id").isNotNull())


def response_status(replies: DataFrame) -> DataFrame:
    """Every reply as 'ok' or 'failed' with its reason and the number of usable candidate IDs."""
    d = decode_replies(replies)
    n = F.when(F.col("reason").isNull(),
               F.coalesce(F.size(F.filter("entries", lambda e: truthy_id(F.variant_get(e, "$.global_id", "variant")).isNotNull())),
                          F.lit(0)))
    n = F.when(F.col("entries").isNull(), F.lit(0)).otherwise(n)
    return d.select("response_id", "job_global_id",
                    F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
                    F.coalesce(n, F.lit(0)).cast("bigint").alias("n_candidates"), "reason")
