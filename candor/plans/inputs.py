"""The inputs of a run, read once from one folder and derived lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candor.operators import exclusions as ex
from candor.sources import sheets
from candor.sources.tables import Tables


class RunInputs:
    """Tables of one root plus the parsed sheets and the known requested keys.

    ``ledger`` defaults to the ``candidate_recs`` table; runs pass the ledger as it stands for them,
    and the job config they have already written, so the sheets are parsed once per run.
    """

    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame | None = None,
                 docs: DataFrame | None = None, replies: DataFrame | None = None,
                 job_config: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._ledger = ledger
        self._docs = docs
        self._replies = replies
        self._job_config = job_config

    @cached_property
    def jobs(self) -> DataFrame:
        return self.tables.read("jobs", ["id", "global_id"])

    @cached_property
    def users(self) -> DataFrame:
        return self.tables.read("users", ["id", "global_id", "nationality"])

    @cached_property
    def applications(self) -> DataFrame:
        return self.tables.read("job_applications", ["id", "job_id", "user_id", "status", "created_at"])

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.tables.read("candidate_recs")

    @cached_property
    def staff(self) -> DataFrame:
        return self.tables.read("staff_emails")

    @cached_property
    def scores(self) -> DataFrame:
        return self.tables.read("match_scores")

    @cached_property
    def docs(self) -> DataFrame:
        return self._docs if self._docs is not None else self.tables.read("sheet_docs")

    @cached_property
    def replies(self) -> DataFrame:
        return self._replies if self._replies is not None else self.tables.read("rec_responses")

    @cached_property
    def parsed_docs(self) -> DataFrame:
        return sheets.parse_documents(self.docs)

    @cached_property
    def config_rows(self) -> DataFrame:
        return sheets.config_rows(self.parsed_docs)

    @cached_property
    def job_config(self) -> DataFrame:
        if self._job_config is not None:
            return self._job_config
        return sheets.fold_job_config(self.config_rows)

    @cached_property
    def known(self) -> DataFrame:
        return ex.known_keys(self.job_config, self.jobs)

    @property
    def exclusion_sources(self) -> tuple[DataFrame, ...]:
        """What exclusion sets are made from, in the order in which ``operators.exclusions`` takes it."""
        return self.known, self.applications, self.jobs, self.users, self.ledger, self.staff
