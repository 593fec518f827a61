"""Batch reports and building blocks over one input folder.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet dataset per table, and
returns a lazy DataFrame. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.arrays import ids_from_json_text, ids_joined, ids_to_json_text
from candor.functions.payloads import message_json, request_json
from candor.operators import affinity, audits, exclusions as ex, ledger as led, replies, schedule, selection as sel, spreading
from candor.plans.inputs import RunInputs
from candor.sources import responses, sheets

RUN_DATE = "2024-02-01"
RUN_START = "2024-02-01 00:00:00"
AS_OF_CUTOFF = "2024-07-01"
UNSCORED_CUTOFF = "2024-10-01"


# Sheets -----------------------------------------------------------------------------------------

def sheet_grid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each landed sheet split into its header and ordered data rows."""
    return sheets.sheet_grid_rows(RunInputs(spark, root).docs)


def sheet_header_bind(spark: SparkSession, root: str) -> DataFrame:
    """The four required columns bound by header name in each valid sheet."""
    return sheets.sheet_header_bind(RunInputs(spark, root).docs)


def sheet_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sheets and sheet rows a run cannot use, with the reason."""
    return sheets.sheet_rejects(RunInputs(spark, root).docs)


def sheet_job_config(spark: SparkSession, root: str) -> DataFrame:
    """One routing row per requested posting key over all valid sheets."""
    return RunInputs(spark, root).job_config


def unknown_job_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requested keys matching no posting, and whether trimming or case folding would match."""
    inp = RunInputs(spark, root)
    return audits.unknown_job_requests(inp.job_config, inp.config_rows, inp.jobs)


def sheet_request_history(spark: SparkSession, root: str) -> DataFrame:
    """How often and when each key was requested across all landed sheets."""
    inp = RunInputs(spark, root)
    return audits.sheet_request_history(sheets.bound_rows(inp.parsed_docs))


def sheet_routing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose sheet rows disagree on routing fields."""
    inp = RunInputs(spark, root)
    return audits.sheet_routing_changes(inp.config_rows, inp.job_config)


# Input quality ----------------------------------------------------------------------------------

def application_dedup_frame(spark: SparkSession, root: str) -> DataFrame:
    inp = RunInputs(spark, root)
    return audits.application_dedup(inp.applications, inp.jobs, inp.users)


def orphan_applications(spark: SparkSession, root: str) -> DataFrame:
    """Applications lost by the exclusion join, by reason."""
    inp = RunInputs(spark, root)
    return audits.orphan_applications(application_dedup_frame(spark, root), inp.users)


def ledger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that cannot serve as an exclusion."""
    inp = RunInputs(spark, root)
    return led.ledger_quarantine(inp.ledger, inp.jobs)


def staff_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staff IDs and whether they are known users."""
    inp = RunInputs(spark, root)
    return audits.staff_list(inp.staff, inp.users)


def shared_global_ids(spark: SparkSession, root: str) -> DataFrame:
    """Posting global IDs held by several internal postings."""
    inp = RunInputs(spark, root)
    return audits.shared_global_ids(inp.jobs, inp.applications)


def nationality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Users by raw nationality value and whether the run accepts it."""
    return audits.nationality_profile(RunInputs(spark, root).users)


def staff_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Staff holding scores or earlier recommendations."""
    inp = RunInputs(spark, root)
    return led.staff_exposure(inp.staff, inp.scores, inp.ledger)


def score_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs scored more than once and whether their scores disagree."""
    return sel.score_duplicates(RunInputs(spark, root).scores)


# Exclusions -------------------------------------------------------------------------------------

def applicant_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every application mapped to public posting and person IDs."""
    inp = RunInputs(spark, root)
    return ex.applicant_pairs(inp.applications, ex.posting_map(inp.jobs), inp.users)


def ledger_decode(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with JSON-typed candidate IDs decoded."""
    return ex.ledger_decode(RunInputs(spark, root).ledger)


def exclusion_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (known requested posting, excluded person) pair."""
    return ex.exclusion_pairs(*RunInputs(spark, root).exclusion_sources)


def exclusion_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each known requested posting's sorted exclusion list and its size."""
    return ex.exclusion_sets(*RunInputs(spark, root).exclusion_sources)


def flagship_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Exclusion sets with the list comma-joined, the summary a run prints per posting."""
    s = exclusion_sets(spark, root)
    return s.select("job_global_id", "n_excluded", ids_joined(F.col("excluded_ids")).alias("excluded_ids_text"))


def single_job_exclusions_for(spark: SparkSession, root: str, global_id: str) -> DataFrame:
    inp = RunInputs(spark, root)
    return ex.single_job_exclusions(global_id, inp.applications, inp.jobs, inp.users, inp.ledger, inp.staff)


def most_scored_posting(spark: SparkSession, root: str) -> str | None:
    """The posting holding the most score rows (ties by smallest ID); a one-row aggregate."""
    top = (RunInputs(spark, root).scores.groupBy("job_global_id").count()
           .orderBy(F.col("count").desc(), F.col("job_global_id")).limit(1).collect())
    return top[0][0] if top else None


def single_job_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """The exclusion list of the most-scored posting, computed as for one posting alone."""
    return single_job_exclusions_for(spark, root, most_scored_posting(spark, root) or "")


def job_histories(spark: SparkSession, root: str) -> DataFrame:
    """Per known requested posting, its applicants and earlier recommendations as sorted lists."""
    inp = RunInputs(spark, root)
    return ex.job_histories(inp.known, inp.applications, inp.jobs, inp.users, inp.ledger)


def exclusion_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per known requested posting, people per exclusion source and the union size."""
    inp = RunInputs(spark, root)
    return ex.exclusion_source_counts(inp.known, inp.applications, inp.jobs, inp.users, inp.ledger, inp.staff)


def exclusions_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Exclusion pairs as they stood before the audit cutoff date."""
    inp = RunInputs(spark, root)
    return ex.exclusions_as_of(inp.known, inp.applications, inp.jobs, inp.users, inp.ledger, inp.staff,
                               AS_OF_CUTOFF)


def exclusion_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exclusion arrays written as the warehouse's JSON array text and decoded back."""
    s = exclusion_sets(spark, root).select("job_global_id", ids_to_json_text(F.col("excluded_ids")).alias("text"))
    return s.select("job_global_id", ids_from_json_text(F.col("text")).alias("ids"))


def with_requests(lists: DataFrame, staff: DataFrame) -> DataFrame:
    """Rows of ``exclusions.own_lists`` with the posting's ``request`` in place of ``own_ids``; other columns stay.

    Requests repeat the whole staff list, so join what else is needed first, and make them where they are used.
    """
    request = request_json(F.col("job_global_id"), F.col("excluded_ids"))
    return ex.with_staff(lists, staff).withColumn("request", request).drop("excluded_ids", "n_excluded")


def recommend_requests(spark: SparkSession, root: str) -> DataFrame:
    """The recommender request of every known requested posting."""
    inp = RunInputs(spark, root)
    return with_requests(ex.own_lists(*inp.exclusion_sources), inp.staff)


# Selection --------------------------------------------------------------------------------------

def nationality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Score rows whose candidate has an allowed nationality."""
    inp = RunInputs(spark, root)
    return sel.nationality_filter(inp.scores, inp.users)


def eligible(inp: RunInputs) -> DataFrame:
    return sel.eligible_pairs(inp.known, inp.scores, inp.users, inp.applications, inp.jobs, inp.ledger,
                              inp.staff)


def eligible_scores(spark: SparkSession, root: str) -> DataFrame:
    """All eligible scored candidates of every known requested posting, ranked without a limit."""
    return sel.rank_all(eligible(RunInputs(spark, root))) \
        .select("job_global_id", "candidate_id", "score", "rank_all")


def recommendations_for(inp: RunInputs, run_date: str = RUN_DATE, limit: int = sel.DEFAULT_LIMIT) -> DataFrame:
    return sel.recommendations(inp.known, eligible(inp), run_date, limit)


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The best 100 eligible, never-recommended candidates per known requested posting."""
    return recommendations_for(RunInputs(spark, root))


def spread_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for all postings at once, with no person sent for more than three postings."""
    return spreading.spread(eligible(RunInputs(spark, root)))


def unscored_recommendations(spark: SparkSession, root: str, cutoff: str = UNSCORED_CUTOFF) -> DataFrame:
    """Whom to recommend for postings that the score table leaves out, learned from applications before ``cutoff``."""
    inp = RunInputs(spark, root)
    applications = inp.applications.filter(F.col("created_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    ledger = inp.ledger.filter(F.col("recommend_at") < F.to_date(F.lit(cutoff)))
    postings = affinity.unscored_postings(inp.jobs, inp.scores)
    applied = ex.applicant_pairs(applications, ex.posting_map(inp.jobs), inp.users).dropna().distinct()
    allowed = sel.allowed_candidates(inp.users).join(ex.staff_ids(inp.staff), "candidate_id", "left_anti")
    excluded = ex.history_pairs(postings, applications, inp.jobs, inp.users, ledger).distinct()
    return affinity.best_by_affinity(postings, affinity.activity(inp.users, applied), applied, allowed, excluded)


def topk_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-scored candidates of every scored posting, no filters."""
    return sel.topk_scores(RunInputs(spark, root).scores)


def eligible_pool_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Eligible candidates per scored posting."""
    inp = RunInputs(spark, root)
    return sel.eligible_pool_sizes(inp.scores, inp.users, inp.applications, inp.jobs, inp.ledger, inp.staff)


def job_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Known requested postings that cannot fill the quota, and why."""
    inp = RunInputs(spark, root)
    return sel.job_shortfall(inp.known, inp.scores, inp.users, inp.applications, inp.jobs, inp.ledger, inp.staff)


def pool_runway(spark: SparkSession, root: str) -> DataFrame:
    """Per known requested posting: people already sent, people still eligible, runs left."""
    inp = RunInputs(spark, root)
    sent = ex.ledger_decode(inp.ledger).join(inp.known.select("job_global_id"), "job_global_id", "left_semi") \
        .filter(F.col("candidate_id").isNotNull())
    return sel.pool_runway(inp.known, eligible(inp), sent)


def message_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One webhook message per recommendation."""
    r = recommendations(spark, root)
    return r.select("job_global_id", "candidate_id",
                    message_json(F.col("candidate_id"), F.col("job_global_id"), F.col("sent_by"),
                                 F.col("name"), F.col("cc")).alias("payload"))


def send_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Send times ten seconds apart in sheet order, then rank."""
    inp = RunInputs(spark, root)
    s = schedule.send_schedule(recommendations_for(inp), inp.job_config, RUN_START)
    return s.select("job_global_id", "candidate_id", "rec_rank", "seq", "send_at")


def score_version_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well each scoring version ranks people who applied above people who did not."""
    inp = RunInputs(spark, root)
    return sel.score_version_quality(inp.scores, ex.applicant_pairs(inp.applications, ex.posting_map(inp.jobs), inp.users))


# Ledger reports ---------------------------------------------------------------------------------

def ledger_compaction_frame(spark: SparkSession, root: str) -> DataFrame:
    return led.ledger_compaction(RunInputs(spark, root).ledger)


def candidate_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Postings per recommended person and over what period."""
    return led.candidate_exposure(RunInputs(spark, root).ledger)


def daily_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Daily ledger volume."""
    return led.daily_recommendations(RunInputs(spark, root).ledger)


# Replies ----------------------------------------------------------------------------------------

def response_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each well-formed reply's list entries in order."""
    return responses.response_entries(RunInputs(spark, root).replies)


def response_status(spark: SparkSession, root: str) -> DataFrame:
    """Every reply classified as usable or failed."""
    return responses.response_status(RunInputs(spark, root).replies)


def response_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate IDs of each usable reply in reply order."""
    return responses.response_candidates(RunInputs(spark, root).replies).drop("doc_id")


def failed_reply_stretches(spark: SparkSession, root: str) -> DataFrame:
    """From when to when the recommender kept failing for a posting."""
    return replies.failed_stretches(RunInputs(spark, root).replies)
