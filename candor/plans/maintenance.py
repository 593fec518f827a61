"""Jobs that rewrite or replay the ledger and the input tables.

Written tables live in the shared work folder (see ``candor.session.work_dir``); each is written
once per input and reused afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.operators import approx, ledger as led, selection as sel
from candor.operators.exclusions import ledger_decode
from candor.operators.routing import routing_as_of
from candor.plans import batch, run
from candor.plans.exclusion_table import ExclusionTable, split_at
from candor.plans.inputs import RunInputs
from candor.plans.ledger_table import LedgerTable
from candor.plans.store import AttemptStore, input_fingerprint
from candor.session import work_dir
from candor.sources import sheets
from candor.sources.tables import table_path

# The exclusion table's first refresh holds what stood before this moment.
REFRESH_FROM = "2024-07-01 00:00:00"


def application_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the applications table without re-landed copies, with orphan flags, and read it back.

    The written table is kept per snapshot of its inputs and rebuilt when they change.
    """
    store = AttemptStore(spark, work_dir(spark, "application_dedup", root))
    snapshot = input_fingerprint(spark, *[table_path(root, t) for t in ("job_applications", "jobs", "users")])
    return store.ensure(snapshot, lambda: batch.application_dedup_frame(spark, root))


def quarantined_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The stored rejects of the landed sheets: each bad sheet or row, the reason and the missing header name.

    They are kept per snapshot of the landed sheets and written anew when sheets land.
    """
    store = AttemptStore(spark, f"{work_dir(spark, 'sheet_job_config', root)}/sheet_rejects")
    snapshot = input_fingerprint(spark, table_path(root, "sheet_docs"))
    return store.ensure(snapshot, lambda: sheets.sheet_rejects(RunInputs(spark, root).docs))


def sheet_header_bind(spark: SparkSession, root: str) -> DataFrame:
    """The four required columns bound by header name in each valid sheet; the others are quarantined."""
    quarantined_sheets(spark, root)
    return batch.sheet_header_bind(spark, root)


def sheet_job_config(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landed sheet, quarantine what a run cannot use, write the job config and read it back.
    The config is kept per snapshot of the landed sheets and rebuilt when sheets land."""
    quarantined_sheets(spark, root)
    snapshot = input_fingerprint(spark, table_path(root, "sheet_docs"))
    store = AttemptStore(spark, f"{work_dir(spark, 'sheet_job_config', root)}/job_config")
    return store.ensure(snapshot, lambda: RunInputs(spark, root).job_config)


def _compacted_store(spark: SparkSession, root: str) -> AttemptStore:
    return AttemptStore(spark, work_dir(spark, "ledger_compacted", root))


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger as one row per (posting, candidate) and read it back.

    The written table replaces the raw history for ledger-derived reads. It is kept per snapshot of
    the ledger's files and rebuilt when rows are appended.
    """
    snapshot = input_fingerprint(spark, table_path(root, "candidate_recs"))
    return _compacted_store(spark, root).ensure(snapshot, lambda: batch.ledger_compaction_frame(spark, root))


def repeat_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs sent more than once, read from the compacted ledger."""
    return led.repeat_recommendations(ledger_compaction(spark, root))


def ledger_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Compacted ledger pairs that the exclusion rules should have stopped."""
    inp = RunInputs(spark, root)
    return led.ledger_conflicts(ledger_compaction(spark, root), inp.applications, inp.jobs, inp.users, inp.staff)


def recommendation_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Per posting, recommended people (from the compacted ledger) who later applied."""
    inp = RunInputs(spark, root)
    return led.recommendation_conversions(ledger_compaction(spark, root), inp.applications, inp.jobs, inp.users)


def recommended_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether people recommended before applying (by the compacted ledger) get further than others."""
    inp = RunInputs(spark, root)
    return led.recommended_outcomes(ledger_compaction(spark, root), inp.applications, inp.jobs, inp.users)


def ledger_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge 'run-1''s outbox pairs into the compacted ledger table; merging a run again is a no-op.

    The table starts from the ledger's rows and is kept per snapshot of the ledger's files.
    """
    params = run.RunParams()
    snapshot = input_fingerprint(spark, table_path(root, "candidate_recs"))
    table = LedgerTable(spark, f"{work_dir(spark, 'ledger_table', root)}/{snapshot}")
    table.merge("ledger", led.decoded(RunInputs(spark, root).ledger))
    outbox = run.execute_run(run.workspace(spark, root, "score_run"), params)
    table.merge(params.run_id, outbox.select(F.col("job_global_id").alias("job_id"), "recommend_at", "candidate_id"))
    return table.read()


def exclusion_refresh(spark: SparkSession, root: str, moment: str = REFRESH_FROM) -> DataFrame:
    """The exclusion table after what arrived from ``moment`` on was added to what stood before it.

    ``is_new`` tells the pairs that the table lacked before the last refresh.
    """
    inputs = RunInputs(spark, root)
    before, after = split_at(inputs, moment)
    files = input_fingerprint(spark, *[table_path(root, t) for t in ("sheet_docs", "jobs", "users", "job_applications", "candidate_recs", "staff_emails")])
    table = ExclusionTable(spark, f"{work_dir(spark, 'exclusion_table', root, moment)}/{files}")
    table.refresh("1", before.without_rows(), before)
    table.refresh("2", before, after)
    return table.read().select("job_global_id", "candidate_id", (F.col("since") == "2").alias("is_new"))


def ledger_routing(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row with the sheet in force when it was sent, and in whose name it went out."""
    inputs = RunInputs(spark, root)
    return routing_as_of(ledger_decode(inputs.ledger), inputs.config_rows)


def successive_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay every valid sheet as its own daily run, in doc_id order, in one pass.

    Runs interact only through the pairs they choose for the same posting, and a posting's
    eligible ranking does not depend on the run date. So the k-th document requesting posting G
    receives ranks 100(k-1)+1 to 100k of G's eligible ranking, renumbered from 1: exactly what a
    sequence of runs would choose, each excluding the pairs of the runs before it.
    """
    inp = RunInputs(spark, root)
    limit = sel.DEFAULT_LIMIT
    per_doc = inp.config_rows.groupBy("doc_id", "job_global_id").agg(F.max("fetched_at").alias("fetched_at")) \
        .join(inp.known.select("job_global_id"), "job_global_id", "left_semi")
    k = Window.partitionBy("job_global_id").orderBy("doc_id")
    per_doc = per_doc.withColumn("turn", F.row_number().over(k))
    ranked = sel.rank_all(batch.eligible(inp)) \
        .withColumn("turn", F.floor((F.col("rank_all") - 1) / limit).cast("int") + 1)
    out = ranked.join(per_doc, ["job_global_id", "turn"])
    return out.select("doc_id", "job_global_id", "candidate_id",
                      (F.col("rank_all") - (F.col("turn") - 1) * limit).cast("bigint").alias("rec_rank"),
                      F.to_date("fetched_at").alias("recommend_at"))


def approx_exclusion_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated exclusion set size per known requested posting."""
    inp = RunInputs(spark, root)
    return approx.approx_exclusion_sizes(inp.known, inp.applications, inp.jobs, inp.users, inp.ledger, inp.staff)


def approx_candidate_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people recommended per month."""
    return approx.approx_candidate_reach(RunInputs(spark, root).ledger)


def approx_eligible_pool(spark: SparkSession, root: str) -> DataFrame:
    """Estimated eligible candidates per scored posting."""
    inp = RunInputs(spark, root)
    return approx.approx_eligible_pool(inp.scores, inp.users, inp.applications, inp.jobs, inp.ledger, inp.staff)
