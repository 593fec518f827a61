"""A full run: sheets to outbox messages and ledger rows, never repeating a recommendation.

Steps, each restart-safe:

1. finish any earlier run whose outbox is complete but whose ledger append is not;
2. parse the run's sheets, keep their rejects and the job config as a snapshot of the run;
3. select candidates from the score table, schedule them and write the outbox once under run_id;
4. append the outbox pairs to the ledger, skipping pairs the ledger already holds;
5. write one job status row per requested key.

A retry of a run ID reuses every step that has a complete attempt, so it writes nothing new. The
ledger is the input ``candidate_recs`` table plus the appends of completed runs; a run reads it
without its own append, so retrying a run sees the same exclusions as its first attempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.json_ids import decode_json_id, encode_json_id
from candor.functions.payloads import message_json
from candor.operators import exclusions, schedule
from candor.operators.audits import audit_outbox
from candor.plans import batch
from candor.plans.inputs import RunInputs
from candor.plans.store import AttemptStore
from candor.session import work_dir
from candor.sources import sheets
from candor.sources.tables import read_table

OUTBOX_COLUMNS = ["run_id", "recommend_at", "job_global_id", "candidate_id", "rec_rank", "send_at", "payload"]
STOP_POINTS = ["before_outbox", "during_outbox", "after_outbox", "during_ledger", "after_ledger"]


class RunInterrupted(RuntimeError):
    """Raised when a run is stopped on purpose at one of ``STOP_POINTS``."""


@dataclass(frozen=True)
class RunParams:
    run_id: str = "run-1"
    run_date: str = batch.RUN_DATE
    start: str = batch.RUN_START
    interval_seconds: int = schedule.DEFAULT_INTERVAL_SECONDS
    limit: int = 100


class RunWorkspace:
    """The outbox, ledger appends and run snapshots of one workspace folder."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark = spark
        self.root = root
        self.folder = folder
        self.outbox = AttemptStore(spark, f"{folder}/outbox")
        self.ledger_appends = AttemptStore(spark, f"{folder}/ledger")
        self.status = AttemptStore(spark, f"{folder}/job_status")
        self.config = AttemptStore(spark, f"{folder}/job_config")
        self.rejects = AttemptStore(spark, f"{folder}/sheet_rejects")
        self.runs = AttemptStore(spark, f"{folder}/runs")

    def ledger(self, without: str | None = None) -> DataFrame:
        """The input ledger plus every completed run's append, optionally without one run's.

        All appends are read by one scan over their committed folders, however many runs there are.
        """
        base = read_table(self.spark, self.root, "candidate_recs")
        paths = [self.ledger_appends.committed(run_id) for run_id in self.ledger_appends.keys() if run_id != without]
        if not paths:
            return base
        return base.unionByName(self.spark.read.schema(base.schema).parquet(*paths))

    def record(self, params: RunParams, inputs: RunInputs) -> None:
        """Keep the run's date and the files of applications and staff that it read, as one row."""
        files = [inputs.applications.inputFiles(), inputs.staff.inputFiles()]
        self.runs.ensure(params.run_id, lambda: self.spark.createDataFrame(
            [(params.run_id, *files, params.run_date)], "run_id string, applications array<string>, staff array<string>, run_date string")
            .coalesce(1))

    def history(self) -> DataFrame:
        """One row per stored run: its date, and the postings, messages and ledger rows that it stored."""
        keys = self.runs.keys()

        def stored(table: AttemptStore, columns: list[str]) -> DataFrame:
            """All runs' rows of a table, with the run's folder name as ``key``, by one scan."""
            paths = [path for path in map(table.committed, keys) if path]
            schema = self.spark.read.parquet(paths[0]).select(*columns).schema.add("key", "string")
            return self.spark.read.schema(schema).option("basePath", table.base).parquet(*paths)

        sent = stored(self.outbox, ["job_global_id"]).groupBy(F.col("key").alias("run_id")).agg(
            F.countDistinct("job_global_id").alias("n_postings"), F.count("*").alias("n_messages"))
        added = stored(self.ledger_appends, ["job_id"]).groupBy(F.col("key").alias("run_id")).agg(F.count("*").alias("n_ledger_rows"))
        runs = stored(self.runs, ["run_id", "run_date"]).join(sent, "run_id", "left").join(added, "run_id", "left")
        return runs.select("run_id", F.to_date("run_date").alias("recommend_at"),
                           *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_postings", "n_messages", "n_ledger_rows")])

    def added_rows(self, run_id: str) -> DataFrame | None:
        return self.ledger_appends.read(run_id)


def _crash_midway(df: DataFrame, column: str) -> DataFrame:
    """Make the write of ``df`` fail inside its tasks, as a lost driver or executor would."""
    return df.withColumn(column, F.when(F.lit(True), F.raise_error(F.lit("run stopped during write")))
                         .otherwise(F.col(column)))


def _ledger_rows(outbox: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for an outbox, minus pairs the ledger already holds for that posting."""
    rows = outbox.select(F.col("job_global_id").alias("job_id"), "recommend_at", "candidate_id")
    held = ledger.select("job_id", decode_json_id(F.col("candidate_id")).alias("candidate_id")) \
        .filter(F.col("candidate_id").isNotNull())
    # The ledger only grows, and its files are small next to its rows in memory, so it is never broadcast.
    fresh = rows.join(held.hint("merge"), ["job_id", "candidate_id"], "left_anti")
    return fresh.select("job_id", "recommend_at", encode_json_id(F.col("candidate_id")).alias("candidate_id"))


def _job_status(config: DataFrame, jobs: DataFrame, outbox: DataFrame) -> DataFrame:
    """'unknown_job' for keys matching no posting, else 'ok' with the messages queued."""
    known = jobs.select(F.col("global_id").alias("job_global_id")).distinct().withColumn("known", F.lit(True))
    counts = outbox.groupBy("job_global_id").agg(F.count("*").alias("n"))
    s = config.select("job_global_id").join(known, "job_global_id", "left").join(counts, "job_global_id", "left")
    return s.select(
        "job_global_id",
        F.when(F.col("known").isNull(), F.lit("unknown_job")).otherwise(F.lit("ok")).alias("status"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_recommended"),
        F.lit(None).cast("string").alias("error"))


class ScoreRoute:
    """Candidates from the score table: the best ``limit`` eligible ones per known posting."""

    def select(self, inputs: RunInputs, params: RunParams) -> DataFrame:
        return batch.recommendations_for(inputs, params.run_date, params.limit)

    def status(self, inputs: RunInputs, config: DataFrame, outbox: DataFrame, params: RunParams) -> DataFrame:
        return _job_status(config, inputs.jobs, outbox)


def build_outbox(inputs: RunInputs, config: DataFrame, params: RunParams, route) -> DataFrame:
    recs = route.select(inputs, params)
    sched = schedule.send_schedule(recs, config, params.start, params.interval_seconds)
    return sched.select(
        F.lit(params.run_id).alias("run_id"), "recommend_at", "job_global_id", "candidate_id", "rec_rank",
        "send_at", "score",
        message_json(F.col("candidate_id"), F.col("job_global_id"), F.col("sent_by"), F.col("name"),
                     F.col("cc")).alias("payload"))


def finish_pending(ws: RunWorkspace) -> None:
    """Append the ledger rows of every run whose outbox is complete and whose append is not."""
    for run_id in ws.outbox.keys():
        if ws.ledger_appends.committed(run_id) is None:
            ws.ledger_appends.write(_ledger_rows(ws.outbox.read(run_id), ws.ledger(without=run_id)), run_id)


def execute_run(ws: RunWorkspace, params: RunParams, docs: DataFrame | None = None,
                stop: str | None = None, route=None) -> DataFrame:
    """Run (or resume) ``params.run_id`` and return its committed outbox.

    ``route`` chooses the candidates (``select``) and labels each requested key (``status``);
    the score table is the default.
    """
    spark, run_id = ws.spark, params.run_id
    route = route or ScoreRoute()
    if ws.outbox.committed(run_id) is None:
        finish_pending(ws)
        inputs = RunInputs(spark, ws.root, ledger=ws.ledger(without=run_id), docs=docs)
        ws.rejects.ensure(run_id, lambda: sheets.sheet_rejects(inputs.docs))
        config = ws.config.ensure(run_id, lambda: inputs.job_config)
        ws.record(params, inputs)
        if stop == "before_outbox":
            raise RunInterrupted(stop)
        inputs = RunInputs(spark, ws.root, ledger=inputs.ledger, docs=docs, job_config=config)
        outbox = build_outbox(inputs, config, params, route)
        if stop == "during_outbox":
            try:
                ws.outbox.write(_crash_midway(outbox, "payload"), run_id)
            except Exception as err:
                raise RunInterrupted(stop) from err
        ws.outbox.write(outbox, run_id)
    outbox = ws.outbox.read(run_id)
    if stop == "after_outbox":
        raise RunInterrupted(stop)
    if ws.ledger_appends.committed(run_id) is None:
        rows = _ledger_rows(outbox, ws.ledger(without=run_id))
        if stop == "during_ledger":
            try:
                ws.ledger_appends.write(_crash_midway(rows, "candidate_id"), run_id)
            except Exception as err:
                raise RunInterrupted(stop) from err
        ws.ledger_appends.write(rows, run_id)
    if stop == "after_ledger":
        raise RunInterrupted(stop)
    if ws.status.committed(run_id) is None:
        inputs = RunInputs(spark, ws.root, ledger=ws.ledger(without=run_id), docs=docs,
                           job_config=ws.config.read(run_id))
        ws.status.write(route.status(inputs, ws.config.read(run_id), outbox, params), run_id)
    return outbox.select(*OUTBOX_COLUMNS)


def workspace(spark: SparkSession, root: str, purpose: str) -> RunWorkspace:
    return RunWorkspace(spark, root, work_dir(spark, purpose, root))


# Registered jobs --------------------------------------------------------------------------------

def recommend_run(spark: SparkSession, root: str) -> DataFrame:
    """Run 'run-1' over the folder's inputs and return its outbox."""
    return execute_run(workspace(spark, root, "score_run"), RunParams())


def job_status(spark: SparkSession, root: str) -> DataFrame:
    """Per requested key of 'run-1': served or unknown, and how many candidates it queued."""
    ws = workspace(spark, root, "score_run")
    execute_run(ws, RunParams())
    return ws.status.read("run-1")


def ledger_append(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger after 'run-1': the input rows plus the run's appended pairs."""
    ws = workspace(spark, root, "score_run")
    execute_run(ws, RunParams())
    return ws.ledger()


def _two_runs(spark: SparkSession, root: str) -> RunWorkspace:
    ws = workspace(spark, root, "repeat_run")
    for run_id in ("run-1", "run-2"):
        execute_run(ws, RunParams(run_id=run_id))
    return ws


def repeat_run(spark: SparkSession, root: str) -> DataFrame:
    """A second run the same day, after the first recorded its pairs: the next best candidates."""
    return _two_runs(spark, root).outbox.read("run-2").select("job_global_id", "candidate_id", "rec_rank", "score")


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """What each stored run sent and recorded, after two runs and a repeated start of the first."""
    ws = _two_runs(spark, root)
    execute_run(ws, RunParams(run_id="run-1"))
    return ws.history()


def _newest_sheets(docs: DataFrame, n: int) -> list:
    """The ``n`` valid sheets fetched last, the newest first, as rows of ``fetched_at`` and ``doc_id``."""
    valid = sheets.parse_documents(docs).filter("reason is null and doc_id is not null and fetched_at is not null")
    return valid.select("fetched_at", "doc_id").orderBy(F.desc("fetched_at"), F.desc("doc_id")).limit(n).collect()


def serve_sheet(ws: RunWorkspace, docs: DataFrame, sheet, run_id: str) -> DataFrame:
    """Run ``run_id`` for one sheet (a row of ``fetched_at`` and ``doc_id``), dated and timed by when it was fetched.

    Without a sheet nothing is served, and the run's outbox is empty.
    """
    if sheet is None:
        return execute_run(ws, RunParams(run_id=run_id), docs=docs.filter("false"))
    fetched = sheet["fetched_at"]
    own = docs.filter((F.col("doc_id") == sheet["doc_id"]) & (F.col("fetched_at") == F.to_timestamp_ntz(F.lit(str(fetched)))))
    return execute_run(ws, RunParams(run_id=run_id, run_date=str(fetched.date()), start=str(fetched)), docs=own)


def latest_sheet_run(spark: SparkSession, root: str, run_id: str = "daily-1") -> DataFrame:
    """The daily run: serve only the newest valid sheet. Give each day's run its own ``run_id``."""
    docs = read_table(spark, root, "sheet_docs")
    return serve_sheet(workspace(spark, root, "daily_run"), docs, next(iter(_newest_sheets(docs, 1)), None), run_id)


def next_day_run(spark: SparkSession, root: str) -> DataFrame:
    """Two daily runs: 'daily-1' before the newest sheet has landed, and 'daily-2', which serves it, a day later."""
    ws, docs = workspace(spark, root, "two_days"), read_table(spark, root, "sheet_docs")
    days = _newest_sheets(docs, 2)[::-1] or [None]
    sent = [serve_sheet(ws, docs, sheet, f"daily-{day}") for day, sheet in enumerate(days, 1)]
    both = sent[0] if len(sent) == 1 else sent[0].unionByName(sent[1])
    routing = F.from_json("payload", "sent_by string, name string, cc string")
    return both.select("run_id", "recommend_at", "job_global_id", "candidate_id", "rec_rank", "send_at", routing.alias("routing")) \
        .select("*", "routing.*").drop("routing")


def run_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop 'run-1' at every stop point in turn, restart until done, and restart once more.

    Returns the ledger rows the run added over all attempts.
    """
    ws = workspace(spark, root, "restart_run")
    params = RunParams()
    for point in STOP_POINTS:
        try:
            execute_run(ws, params, stop=point)
        except RunInterrupted:
            pass
    execute_run(ws, params)
    execute_run(ws, params)
    return ws.added_rows(params.run_id)


def outbox_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check 'run-1''s outbox against the run's promises; a correct run gives no rows.

    Applications and staff are read from the files that the run read, so those landed later don't count.
    """
    ws = workspace(spark, root, "score_run")
    outbox = execute_run(ws, RunParams())
    inputs = RunInputs(spark, root)
    seen = ws.runs.read("run-1").first()
    applications, staff = (spark.read.parquet(*seen[table]) for table in ("applications", "staff"))
    keys = outbox.select("job_global_id").distinct()
    history = exclusions.history_pairs(keys, applications, inputs.jobs, inputs.users, ws.ledger(without="run-1"))
    return audit_outbox(outbox, history, exclusions.staff_ids(staff), inputs.users, limit=RunParams().limit,
                        interval=RunParams().interval_seconds)
