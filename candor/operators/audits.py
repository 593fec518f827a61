"""Data-quality reports over the raw inputs: copies, orphans, staff, shared IDs and sheet keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.operators.selection import ALLOWED_NATIONALITIES, allowed_candidates


def application_dedup(applications: DataFrame, jobs: DataFrame, users: DataFrame) -> DataFrame:
    """One row per application id (copies share an id and are identical), with found flags."""
    apps = applications.select("id", "job_id", "user_id", "status", "created_at").dropDuplicates(["id"])
    jf = jobs.select(F.col("id").alias("job_id")).distinct().withColumn("job_found", F.lit(True))
    uf = users.select(F.col("id").alias("user_id")).distinct().withColumn("user_found", F.lit(True))
    out = apps.join(jf, "job_id", "left").join(uf, "user_id", "left")
    return out.select("id", "job_id", "user_id", "status", "created_at",
                      F.coalesce("job_found", F.lit(False)).alias("job_found"),
                      F.coalesce("user_found", F.lit(False)).alias("user_found"))


def orphan_applications(deduped: DataFrame, users: DataFrame) -> DataFrame:
    """Applications the exclusion join loses, by reason, over distinct application ids."""
    uid = users.select(F.col("id").alias("user_id"), F.col("global_id").isNull().alias("no_gid"))
    d = deduped.join(uid, "user_id", "left")
    reason = (F.when(~F.col("job_found") & F.col("user_found"), F.lit("missing_job"))
              .when(F.col("job_found") & ~F.col("user_found"), F.lit("missing_user"))
              .when(~F.col("job_found") & ~F.col("user_found"), F.lit("missing_both"))
              .when(F.col("no_gid"), F.lit("user_without_id")))
    return d.withColumn("reason", reason).filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count("*").cast("bigint").alias("n_applications"),
        F.countDistinct("job_id").cast("bigint").alias("n_jobs"))


def staff_list(staff: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-NULL staff IDs, their entry count, and whether they are known users."""
    g = staff.filter(F.col("user_global_id").isNotNull()).groupBy("user_global_id") \
        .agg(F.count("*").cast("bigint").alias("n_entries"))
    known = users.select(F.col("global_id").alias("user_global_id")).filter(F.col("user_global_id").isNotNull()) \
        .distinct().withColumn("k", F.lit(True))
    return g.join(known, "user_global_id", "left").select(
        "user_global_id", "n_entries", F.coalesce("k", F.lit(False)).alias("known_user"))


def shared_global_ids(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Global IDs held by two or more postings, with their ids and application rows."""
    g = jobs.groupBy("global_id").agg(F.count("*").cast("bigint").alias("n_postings"),
                                      F.array_sort(F.collect_list("id")).alias("posting_ids"))
    shared = g.filter(F.col("n_postings") >= 2)
    members = shared.select("global_id", F.explode("posting_ids").alias("job_id"))
    n_apps = applications.select("job_id").join(members, "job_id") \
        .groupBy("global_id").agg(F.count("*").cast("bigint").alias("n_applications"))
    return shared.join(n_apps, "global_id", "left").select(
        "global_id", "n_postings", "posting_ids",
        F.coalesce("n_applications", F.lit(0)).cast("bigint").alias("n_applications"))


def nationality_profile(users: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Users per raw nationality value (NULL is one group) and whether a run accepts it."""
    allowed = ALLOWED_NATIONALITIES if allowed is None else allowed
    g = users.groupBy("nationality").agg(F.count("*").cast("bigint").alias("n_users"),
                                         F.count("global_id").cast("bigint").alias("n_with_id"))
    return g.withColumn("allowed", F.coalesce(F.col("nationality").isin(*allowed), F.lit(False)))


def unknown_job_requests(job_config: DataFrame, rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Requested keys matching no posting, with whether trimming or case folding would match."""
    gids = jobs.select(F.col("global_id").alias("g")).distinct()
    unknown = job_config.select("job_global_id").join(gids, F.col("job_global_id") == F.col("g"), "left_anti")
    n_rows = rows.groupBy("job_global_id").agg(F.count("*").cast("bigint").alias("n_rows"))
    trimmed = F.regexp_replace("job_global_id", r"(?U)^\s+|\s+$", "")
    u = unknown.join(n_rows, "job_global_id").withColumn("t", trimmed).withColumn("f", F.lower(trimmed))
    tm = gids.select(F.col("g").alias("t")).withColumn("trimmed_match", F.lit(True))
    fm = gids.select(F.lower("g").alias("f")).distinct().withColumn("casefold_match", F.lit(True))
    u = u.join(tm, "t", "left").join(fm, "f", "left")
    return u.select("job_global_id", "n_rows",
                    F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match"),
                    F.coalesce("casefold_match", F.lit(False)).alias("casefold_match"))


def sheet_request_history(bound: DataFrame) -> DataFrame:
    """Per requested key: documents and rows carrying it, and when those documents were landed."""
    b = bound.filter(F.col("global_id").isNotNull())
    return b.groupBy(F.col("global_id").alias("job_global_id")).agg(
        F.countDistinct("doc_id").cast("bigint").alias("n_docs"),
        F.count("*").cast("bigint").alias("n_rows"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))


def sheet_routing_changes(rows: DataFrame, job_config: DataFrame) -> DataFrame:
    """Keys whose rows disagree on (sent_by, name, cc), with the values the config keeps."""
    g = rows.groupBy("job_global_id").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.countDistinct(F.struct("sent_by", "name", "cc")).cast("bigint").alias("n_variants"))
    return g.filter((F.col("n_rows") >= 2) & (F.col("n_variants") > 1)) \
        .join(job_config.select("job_global_id", "sent_by", "name", "cc"), "job_global_id")


def _late_or_early(outbox: DataFrame, interval: int) -> DataFrame:
    """Messages not sent exactly ``interval`` seconds after the one before; the first is always right.

    Time is cut into slots of one interval, so a message's right predecessor is the last one of the slot
    before its own, and any message that is not the first of its slot comes too early. Nothing is sorted
    beyond a slot. Messages of the same time count in the order of their IDs.
    """
    step = interval * 1_000_000
    timed = outbox.withColumn("at", F.unix_micros(F.col("send_at").cast("timestamp")))
    slot = F.floor(F.col("at") / step)
    order = Window.partitionBy("slot").orderBy("at", "job_global_id", "candidate_id", "rec_rank")
    placed = timed.withColumn("slot", slot).withColumn("place", F.row_number().over(order))
    before = timed.groupBy((slot + 1).alias("slot")).agg(F.max("at").alias("before"))
    start = timed.agg(F.min("at").alias("start"))
    right = (F.col("place") == 1) & ((F.col("at") == F.col("start")) | F.coalesce(F.col("at") - F.col("before") == step, F.lit(False)))
    return placed.join(before, "slot", "left").crossJoin(start).filter(~right)


def audit_outbox(outbox: DataFrame, history: DataFrame, staff: DataFrame, users: DataFrame, limit: int,
                 interval: int) -> DataFrame:
    """Outbox rows that break a run's promises, one row per pair and failed check.

    Checks: 'excluded' (the pair was in ``history``, or the candidate in ``staff``, before the run),
    'repeated', 'over_limit', 'rank_gap' (a posting's ranks are not exactly 1..n), 'not_allowed'
    (nationality) and 'spacing'.
    """
    o = outbox.select("job_global_id", "candidate_id", "rec_rank", "send_at")
    pair = ["job_global_id", "candidate_id"]
    ranks = o.groupBy("job_global_id").agg(F.count("*").alias("n"), F.countDistinct("rec_rank").alias("d"),
                                           F.min("rec_rank").alias("lo"), F.max("rec_rank").alias("hi"))
    gappy = ranks.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    failed = {
        "excluded": o.join(history.select(*pair), pair, "left_semi").select(*pair)
        .unionByName(o.join(staff.select("candidate_id"), "candidate_id", "left_semi").select(*pair)),
        "repeated": o.groupBy(*pair).count().filter(F.col("count") > 1),
        "over_limit": o.filter(F.col("rec_rank") > limit),
        "rank_gap": o.join(gappy.select("job_global_id"), "job_global_id", "left_semi"),
        "not_allowed": o.join(allowed_candidates(users), "candidate_id", "left_anti"),
        "spacing": _late_or_early(o, interval),
    }
    rows = [df.select(*pair, F.lit(name).alias("check_name")) for name, df in failed.items()]
    return reduce(DataFrame.unionByName, rows).distinct()
