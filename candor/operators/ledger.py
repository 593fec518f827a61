"""The recommendation ledger: decoding, compaction, merge, audits and reports.

The raw ledger is append-only and grows with every run. Compaction keeps one row per (posting,
candidate) with when and how often the pair was sent; the set of pairs, and so every exclusion
derived from the ledger, is unchanged by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.functions.json_ids import decode_json_id, is_json_nonempty_string
from candor.operators.exclusions import applicant_pairs, posting_map, staff_ids

COMPACT_COLUMNS = ["job_id", "candidate_id", "first_recommended_at", "last_recommended_at", "n_rows", "n_dates"]


def decoded(ledger: DataFrame) -> DataFrame:
    """Ledger rows (job_id, recommend_at, candidate_id decoded), undecodable rows dropped."""
    return ledger.select("job_id", "recommend_at", decode_json_id(F.col("candidate_id")).alias("candidate_id")) \
        .filter(F.col("candidate_id").isNotNull())


def compact(rows: DataFrame) -> DataFrame:
    """Fold decoded ledger rows into one row per (job_id, candidate_id)."""
    return rows.groupBy("job_id", "candidate_id").agg(
        F.min("recommend_at").alias("first_recommended_at"),
        F.max("recommend_at").alias("last_recommended_at"),
        F.count("*").cast("bigint").alias("n_rows"),
        F.countDistinct("recommend_at").cast("bigint").alias("n_dates"))


def ledger_compaction(ledger: DataFrame) -> DataFrame:
    return compact(decoded(ledger))


# A pair with the dates it was sent on, which lets any batches of rows be folded together in any order.
PAIR_SCHEMA = "job_id string, candidate_id string, first_at date, last_at date, n_rows bigint, dates array<date>"


def pairs_of(rows: DataFrame) -> DataFrame:
    """Decoded ledger rows (job_id, recommend_at, candidate_id) as pairs with their dates."""
    return rows.groupBy("job_id", "candidate_id").agg(
        F.min("recommend_at").alias("first_at"), F.max("recommend_at").alias("last_at"),
        F.count("*").cast("bigint").alias("n_rows"), F.array_sort(F.collect_set("recommend_at")).alias("dates"))


def fold_pairs(pairs: DataFrame) -> DataFrame:
    """One row per pair from the pairs of several batches."""
    return pairs.groupBy("job_id", "candidate_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"))


def compacted(pairs: DataFrame) -> DataFrame:
    """Folded pairs in the columns of ``compact``."""
    return pairs.select("job_id", "candidate_id", F.col("first_at").alias("first_recommended_at"), F.col("last_at").alias("last_recommended_at"),
                        "n_rows", F.size("dates").cast("bigint").alias("n_dates"))


def repeat_recommendations(compacted: DataFrame) -> DataFrame:
    """Pairs sent more than once: 'same_day' when all on one date, else 'later_run'."""
    return compacted.filter(F.col("n_rows") > 1).select(
        "job_id", "candidate_id", "n_rows", "n_dates", "first_recommended_at",
        F.when(F.col("n_dates") == 1, F.lit("same_day")).otherwise(F.lit("later_run")).alias("kind"))


def candidate_exposure(ledger: DataFrame) -> DataFrame:
    """Per recommended person: postings, rows and the date range."""
    return decoded(ledger).groupBy("candidate_id").agg(
        F.countDistinct("job_id").cast("bigint").alias("n_postings"),
        F.count("*").cast("bigint").alias("n_rows"),
        F.min("recommend_at").alias("first_at"), F.max("recommend_at").alias("last_at"))


def daily_recommendations(ledger: DataFrame) -> DataFrame:
    """Per run date: rows, postings, distinct candidates and distinct pairs."""
    d = ledger.select("job_id", "recommend_at", decode_json_id(F.col("candidate_id")).alias("cand"))
    return d.groupBy("recommend_at").agg(
        F.count("*").cast("bigint").alias("n_rows"),
        F.countDistinct("job_id").cast("bigint").alias("n_postings"),
        F.countDistinct("cand").cast("bigint").alias("n_candidates"),
        F.countDistinct("job_id", "cand").cast("bigint").alias("n_pairs"))


def ledger_quarantine(ledger: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct ledger rows that cannot serve as an exclusion, with their repeat count and reason."""
    g = ledger.groupBy("job_id", "recommend_at", "candidate_id").agg(F.count("*").cast("bigint").alias("n_rows"))
    known = jobs.select(F.col("global_id").alias("job_id")).distinct().withColumn("known", F.lit(True))
    g = g.join(known, "job_id", "left")
    reason = (F.when(~is_json_nonempty_string(F.col("candidate_id")), F.lit("bad_candidate"))
              .when(F.col("known").isNull(), F.lit("unknown_job")))
    return g.select("job_id", "recommend_at", "candidate_id", "n_rows", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def _application_dates(applications: DataFrame, jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Per (job_id = posting global ID, candidate_id): earliest and latest application date."""
    pairs = applicant_pairs(applications, posting_map(jobs), users, extra=("created_at",)) \
        .filter(F.col("candidate_id").isNotNull())
    return pairs.groupBy(F.col("job_global_id").alias("job_id"), "candidate_id").agg(
        F.min(F.to_date("created_at")).alias("first_applied"),
        F.max(F.to_date("created_at")).alias("last_applied"))


def ledger_conflicts(compacted: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                     staff: DataFrame) -> DataFrame:
    """Ledger pairs the rules should have stopped: 'staff', else 'applied_before' the first send."""
    st = staff_ids(staff).withColumn("is_staff", F.lit(True))
    apps = _application_dates(applications, jobs, users)
    j = compacted.select("job_id", "candidate_id", "first_recommended_at") \
        .join(st, "candidate_id", "left").join(apps, ["job_id", "candidate_id"], "left")
    reason = (F.when(F.col("is_staff"), F.lit("staff"))
              .when(F.col("first_applied") < F.col("first_recommended_at"), F.lit("applied_before")))
    return j.select("job_id", "candidate_id", "first_recommended_at", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def recommendation_conversions(compacted: DataFrame, applications: DataFrame, jobs: DataFrame,
                               users: DataFrame) -> DataFrame:
    """Per posting: recommended pairs, those that applied on or after the first send, and the rate."""
    apps = _application_dates(applications, jobs, users)
    j = compacted.select("job_id", "candidate_id", "first_recommended_at") \
        .join(apps, ["job_id", "candidate_id"], "left")
    converted = F.coalesce(F.col("last_applied") >= F.col("first_recommended_at"), F.lit(False))
    g = j.groupBy("job_id").agg(F.count("*").cast("bigint").alias("n_recommended"),
                                F.count_if(converted).cast("bigint").alias("n_converted"))
    return g.withColumn("rate", F.col("n_converted").cast("double") / F.col("n_recommended").cast("double"))


def staff_exposure(staff: DataFrame, scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staff who hold scores or ledger rows: scored postings (any version) and ledger rows."""
    st = staff_ids(staff).withColumnRenamed("candidate_id", "user_global_id")
    scored = scores.join(st.withColumnRenamed("user_global_id", "candidate_id"), "candidate_id", "left_semi") \
        .groupBy(F.col("candidate_id").alias("user_global_id")) \
        .agg(F.countDistinct("job_global_id").cast("bigint").alias("n_scored_postings"))
    led = decoded(ledger).join(st.withColumnRenamed("user_global_id", "candidate_id"), "candidate_id", "left_semi") \
        .groupBy(F.col("candidate_id").alias("user_global_id")) \
        .agg(F.count("*").cast("bigint").alias("n_ledger_rows"))
    z = F.lit(0).cast("bigint")
    return scored.join(led, "user_global_id", "full").select(
        "user_global_id", F.coalesce("n_scored_postings", z).alias("n_scored_postings"),
        F.coalesce("n_ledger_rows", z).alias("n_ledger_rows"))


def recommended_outcomes(compacted: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame) -> DataFrame:
    """Applications by status, and their share, for people recommended before they applied and for all others."""
    applied = applicant_pairs(applications, posting_map(jobs), users, extra=("id", "status", "created_at")) \
        .filter("job_global_id is not null and candidate_id is not null").dropDuplicates(["id"])
    sent = compacted.select(F.col("job_id").alias("job_global_id"), "candidate_id", "first_recommended_at")
    source = F.when(F.col("first_recommended_at") <= F.to_date("created_at"), "recommended").otherwise("organic")
    counts = applied.join(sent, ["job_global_id", "candidate_id"], "left").groupBy(source.alias("source"), "status") \
        .agg(F.count("*").alias("n_applications"))
    return counts.withColumn("share", F.col("n_applications") / F.sum("n_applications").over(Window.partitionBy("source")))
