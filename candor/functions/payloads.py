"""JSON documents exchanged with the recommender and the webhook."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candor.functions.arrays import array_default_empty

# Fixed recommender request options of a run: how many candidates to ask for, whether to ask for
# similar postings, the model version, the minimum top-k, and the allowed nationalities in order.
DEFAULT_REQUEST_OPTIONS = {
    "limit": 100,
    "similar": False,
    "version": "v1.2",
    "minimum_topk": 100,
    "nationality": ["Malaysian", ""],
}


def request_json(global_id: Column, exclude_ids: Column, options: dict | None = None) -> Column:
    """The recommender request for one posting as JSON text.

    Members: global_id, exclude_global_ids, limit, similar, version, minimum_topk, nationality.
    IDs are written as JSON strings by ``to_json``, so no ID is altered.
    """
    opts = dict(DEFAULT_REQUEST_OPTIONS)
    opts.update(options or {})
    return F.to_json(F.struct(
        global_id.alias("global_id"),
        array_default_empty(exclude_ids).alias("exclude_global_ids"),
        F.lit(int(opts["limit"])).alias("limit"),
        F.lit(bool(opts["similar"])).alias("similar"),
        F.lit(str(opts["version"])).alias("version"),
        F.lit(int(opts["minimum_topk"])).alias("minimum_topk"),
        F.array(*[F.lit(str(n)) for n in opts["nationality"]]).cast("array<string>").alias("nationality"),
    ))


def message_json(candidate_id: Column, job_global_id: Column, sent_by: Column, name: Column,
                 cc: Column) -> Column:
    """One webhook message: five string members, blanks as '' and never NULL.

    ``candidate_ids`` holds a single ID, as the receiving webhook expects.
    """
    blank = F.lit("")
    return F.to_json(F.struct(
        F.coalesce(candidate_id, blank).alias("candidate_ids"),
        F.coalesce(job_global_id, blank).alias("job_global_id"),
        F.coalesce(sent_by, blank).alias("sent_by"),
        F.coalesce(name, blank).alias("name"),
        F.coalesce(cc, blank).alias("cc"),
    ))
