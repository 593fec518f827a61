"""Streaming jobs over the landed tables.

Each job reads one input table as a stream, folds every micro-batch into a partial aggregate
(``candor.streaming.partials``) and returns the combined current state as a DataFrame. Static
tables (postings, users) join the stream as lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.operators.exclusions import applicant_pairs, posting_map
from candor.operators.ledger import PAIR_SCHEMA, compacted, decoded, fold_pairs, pairs_of
from candor.plans.inputs import RunInputs
from candor.plans.recommender import recommender_run_for
from candor.session import work_dir
from candor.sources import sheets
from candor.sources.tables import read_table
from candor.streaming.partials import PartialTable, run_to_end, table_stream


def _partials(spark: SparkSession, root: str, purpose: str, schema: str, fold, fold_every: int = 8) -> PartialTable:
    return PartialTable(spark, work_dir(spark, purpose, root), schema, fold, fold_every)


# Ledger -----------------------------------------------------------------------------------------

def compacted_pairs(spark: SparkSession, root: str, files_per_trigger: int | None = None,
                    fold_every: int = 8) -> DataFrame:
    """Stream the ledger into per-batch pair partials and fold them into the compacted ledger."""
    table = _partials(spark, root, "ledger_stream_pairs", PAIR_SCHEMA, fold_pairs, fold_every)
    run_to_end(table_stream(spark, root, "candidate_recs", files_per_trigger), table, lambda rows: pairs_of(decoded(rows)))
    return compacted(table.current())


def ledger_stream_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The compacted ledger, kept current by upserting streamed ledger rows."""
    return compacted_pairs(spark, root)


def ledger_stream_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: distinct excluded candidates from the streamed ledger and its latest date."""
    return compacted_pairs(spark, root).groupBy("job_id").agg(
        F.count("*").cast("bigint").alias("n_candidates"),
        F.max("last_recommended_at").alias("last_recommended_at"))


DAILY_PARTIAL = "recommend_at date, job_id string, n_rows bigint"


def daily_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily ledger volume on the streamed ledger; late rows fold into their own date."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("recommend_at", "job_id").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))

    table = _partials(spark, root, "ledger_stream_daily", DAILY_PARTIAL, fold)
    run_to_end(table_stream(spark, root, "candidate_recs"), table,
               lambda b: b.groupBy("recommend_at", "job_id").agg(F.count("*").cast("bigint").alias("n_rows")))
    return table.current().groupBy("recommend_at").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                               F.count("*").cast("bigint").alias("n_postings"))


# Applications -----------------------------------------------------------------------------------

APPLIED_PARTIAL = "job_global_id string, candidate_id string, first_applied_at timestamp_ntz"


def applications_stream_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """The applicant part of every posting's exclusion set, maintained from the applications stream."""
    jobs = read_table(spark, root, "jobs", ["id", "global_id"])
    users = read_table(spark, root, "users", ["id", "global_id"])

    def partial(batch: DataFrame) -> DataFrame:
        pairs = applicant_pairs(batch, posting_map(jobs), users, extra=("created_at",)).filter(F.col("candidate_id").isNotNull())
        return pairs.groupBy("job_global_id", "candidate_id").agg(F.min("created_at").alias("first_applied_at"))

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("job_global_id", "candidate_id").agg(F.min("first_applied_at").alias("first_applied_at"))

    table = _partials(spark, root, "applications_stream", APPLIED_PARTIAL, fold)
    run_to_end(table_stream(spark, root, "job_applications"), table, partial)
    return table.current()


# Sheets -----------------------------------------------------------------------------------------

CONFIG_PARTIAL = ("job_global_id string, first_doc_id bigint, first_row_no bigint, last_doc_id bigint, "
                  "last_row_no bigint, sent_by string, name string, cc string")


def sheet_stream_config(spark: SparkSession, root: str) -> DataFrame:
    """Fold sheets, arriving in any order, into the standing job config; rejects are kept per batch."""
    rejects = _partials(spark, root, "sheet_stream_rejects", "doc_id bigint, row_no bigint, reason string, missing string",
                        lambda rows: rows.distinct())

    def fold(rows: DataFrame) -> DataFrame:
        first = F.struct("first_doc_id", "first_row_no")
        last = F.struct("last_doc_id", "last_row_no")
        g = rows.groupBy("job_global_id").agg(F.min(first).alias("f"), F.max(last).alias("l"),
                                              F.max_by(F.struct("sent_by", "name", "cc"), last).alias("v"))
        return g.select("job_global_id", F.col("f.first_doc_id").alias("first_doc_id"),
                        F.col("f.first_row_no").alias("first_row_no"), F.col("l.last_doc_id").alias("last_doc_id"),
                        F.col("l.last_row_no").alias("last_row_no"), "v.sent_by", "v.name", "v.cc")

    def partial(batch: DataFrame) -> DataFrame:
        rows = sheets.config_rows(sheets.parse_documents(batch))
        return fold(rows.select("job_global_id", F.col("doc_id").alias("first_doc_id"),
                                F.col("row_no").alias("first_row_no"), F.col("doc_id").alias("last_doc_id"),
                                F.col("row_no").alias("last_row_no"), "sent_by", "name", "cc"))

    table = _partials(spark, root, "sheet_stream_config", CONFIG_PARTIAL, fold)
    stream = table_stream(spark, root, "sheet_docs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rejects.write_batch(sheets.sheet_rejects(batch), batch_id)
        table.write_batch(partial(batch), batch_id)

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", table.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current().select("job_global_id", "first_doc_id", "first_row_no", "sent_by", "name", "cc")


# Replies ----------------------------------------------------------------------------------------

OUTBOX_PARTIAL = "response_id bigint, job_global_id string, candidate_id string, rec_rank bigint"


def response_stream_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows made from recommender replies as they land, each reply's rows written once."""
    def partial(batch: DataFrame) -> DataFrame:
        inp = RunInputs(spark, root, replies=batch)
        return recommender_run_for(inp).select("response_id", "job_global_id", "candidate_id", "rec_rank")

    # Each reply arrives in exactly one batch, so folding only gathers rows into fewer files.
    table = _partials(spark, root, "response_stream_outbox", OUTBOX_PARTIAL, lambda rows: rows)
    run_to_end(table_stream(spark, root, "rec_responses"), table, partial)
    return table.current()
