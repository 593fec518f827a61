"""Every requested posting's best eligible candidates, kept current while scores stream in.

Each batch of scores is cut to eligible pairs and to the best of each posting before it is stored, so a posting
with very many scores sends few rows onward. The stored lists are then folded with that cut. Both steps keep a
pair's highest score and the best pairs of a posting, so the lists depend neither on the order in which scores
arrive nor on how they are split into batches. Who may be recommended for what is worked out once, from the other
tables as they stood when the stream was first started, and stored beside the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.operators import selection as sel
from candor.operators.exclusions import history_pairs, staff_ids
from candor.plans.inputs import RunInputs
from candor.plans.store import AttemptStore, input_fingerprint
from candor.session import work_dir
from candor.sources.tables import table_path
from candor.streaming.partials import PartialTable, run_to_end, table_stream

_LISTS = "job_global_id string, candidate_id string, score bigint"
_PAIR = ["job_global_id", "candidate_id"]
_RULES_FROM = ("sheet_docs", "jobs", "users", "job_applications", "candidate_recs", "staff_emails")


class LiveRecommendations:
    """The standing lists of one input folder, below ``folder``."""

    def __init__(self, spark: SparkSession, root: str, folder: str, limit: int = sel.DEFAULT_LIMIT):
        self.spark = spark
        self.root = root
        self.limit = limit
        self.rules = AttemptStore(spark, f"{folder}/rules")
        # A list holds at most ``limit`` rows, so it is cheap to fold after every batch.
        self.lists = PartialTable(spark, f"{folder}/lists", _LISTS, self._best, fold_every=1)

    def _best(self, pairs: DataFrame) -> DataFrame:
        highest = pairs.groupBy(*_PAIR).agg(F.max("score").alias("score"))
        return sel.top_k(highest, self.limit).drop("rec_rank")

    def update(self, files_per_trigger: int | None = None) -> None:
        """Take in the scores that have landed since the last update."""
        inp = RunInputs(self.spark, self.root)
        postings = self.rules.ensure("postings", lambda: inp.known.select("job_global_id"))
        people = self.rules.ensure("people", lambda: sel.allowed_candidates(inp.users).distinct()
                                   .join(staff_ids(inp.staff), "candidate_id", "left_anti"))
        excluded = self.rules.ensure("excluded", lambda: history_pairs(
            postings, inp.applications, inp.jobs, inp.users, inp.ledger).distinct())

        def eligible(batch: DataFrame) -> DataFrame:
            best = sel.best_scores(batch.join(postings, "job_global_id", "left_semi"))
            return self._best(best.join(people, "candidate_id", "left_semi").join(excluded, _PAIR, "left_anti"))

        run_to_end(table_stream(self.spark, self.root, "match_scores", files_per_trigger), self.lists, eligible)

    def current(self) -> DataFrame:
        """The lists after every score taken in so far, ranked from 1."""
        return sel.top_k(self.lists.current(), self.limit).select(*_PAIR, "rec_rank", "score")


def live_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each known requested posting's 100 best eligible candidates, from the score table read as a stream.

    Lists belong to one state of the other tables; when one of these changes, new lists are started.
    """
    rules = input_fingerprint(spark, *[table_path(root, name) for name in _RULES_FROM])
    live = LiveRecommendations(spark, root, work_dir(spark, "live_recommendations", root, rules))
    live.update()
    return live.current()
