"""Applications mapped to public IDs as they stream in, even if they land before their posting or person does.

The three tables are read as streams, in any order. Each keeps what has landed as partial rows under its batch's ID
(``PartialTable``), so a replayed batch changes nothing. Applications that wait for a posting or a person are a stored
table of their own: every round offers only these, and the ones that have just landed, to the postings and people, so
applications that are mapped already are not joined again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.plans.store import AttemptStore
from candor.session import work_dir
from candor.streaming.partials import PartialTable, run_to_end, table_stream

_LANDED = "id bigint, job_id bigint, user_id bigint"
_MAPPED = f"{_LANDED}, job_global_id string, candidate_id string, waiting_for string"


class ApplicationLanding:
    """Streamed applications of one input folder, with their public IDs, below ``folder``."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark = spark
        self.root = root
        ids = "id bigint, global_id string"
        self.tables = {
            "job_applications": PartialTable(spark, f"{folder}/applications", _LANDED, lambda rows: rows.dropDuplicates(["id"])),
            "jobs": PartialTable(spark, f"{folder}/jobs", ids, lambda rows: rows.dropDuplicates(["id"])),
            "users": PartialTable(spark, f"{folder}/users", ids, lambda rows: rows.dropDuplicates(["id"]))}
        self.rounds = AttemptStore(spark, f"{folder}/rounds")

    def land(self, name: str, files_per_trigger: int | None = None) -> None:
        """Take in what is new of one input table."""
        columns = [field.split(" ")[0] for field in self.tables[name].schema.split(", ")]
        run_to_end(table_stream(self.spark, self.root, name, files_per_trigger), self.tables[name], lambda batch: batch.select(*columns).distinct())

    def settle(self) -> None:
        """Offer waiting and new applications to all postings and people that have landed, and store the outcome."""
        earlier = self.rounds.keys()
        past = self._rounds()
        waiting = past.filter(F.col("round") == len(earlier)).filter("waiting_for is not null").select("id", "job_id", "user_id")
        fresh = self.tables["job_applications"].current().join(past.select("id"), "id", "left_anti")
        job, user = (self.tables[name].current().select(F.col("id").alias(key), F.col("global_id").alias(public), F.lit(True).alias(f"has_{key}"))
                     for name, key, public in (("jobs", "job_id", "job_global_id"), ("users", "user_id", "candidate_id")))
        offered = waiting.unionByName(fresh).join(job, "job_id", "left").join(user, "user_id", "left")
        no_job, no_user = F.col("has_job_id").isNull(), F.col("has_user_id").isNull()
        state = F.when(no_job & no_user, "both").when(no_job, "job").when(no_user, "user")
        self.rounds.write(offered.select("id", "job_id", "user_id", "job_global_id", "candidate_id", state.alias("waiting_for"),
                                         F.lit(len(earlier) + 1).alias("round")), f"{len(earlier) + 1:08d}")

    def _rounds(self) -> DataFrame:
        paths, schema = [self.rounds.committed(key) for key in self.rounds.keys()], f"{_MAPPED}, round int"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """One row per application: its public IDs, and what it still waits for."""
        last = F.lit(len(self.rounds.keys()))
        rows = self._rounds().filter(F.col("waiting_for").isNull() | (F.col("round") == last))
        return rows.select("id", "job_global_id", "candidate_id", "waiting_for")


def application_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Applications first, then people, then postings: each application's public IDs, and what it still waits for."""
    landing = ApplicationLanding(spark, root, work_dir(spark, "application_landing", root))
    for name in ("job_applications", "users", "jobs"):
        landing.land(name)
        landing.settle()
    return landing.current()
