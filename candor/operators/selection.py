"""Choosing candidates from the score table.

A candidate is eligible for posting G when it has a non-NULL score of the run's model version for G,
some user with that global ID has an allowed nationality (matched exactly; NULL is not blank), and
(G, candidate) is not excluded. A pair's score is its highest; ranks order by score descending, then
candidate ID ascending in binary order, and have no gaps or ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.operators.exclusions import history_pairs, staff_ids

# Nationalities a run accepts, matched exactly: a blank value is accepted, a NULL one is not.
ALLOWED_NATIONALITIES = ["Malaysian", ""]
SCORE_VERSION = "v1.2"
DEFAULT_LIMIT = 100


def allowed_candidates(users: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Global IDs of users with an allowed nationality, as candidate_id (may repeat)."""
    allowed = ALLOWED_NATIONALITIES if allowed is None else allowed
    return (users.filter(F.col("nationality").isin(*allowed) & F.col("global_id").isNotNull())
            .select(F.col("global_id").alias("candidate_id")))


def nationality_filter(scores: DataFrame, users: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Score rows whose candidate is an allowed user; rows and column order unchanged, repeats kept."""
    return scores.join(allowed_candidates(users, allowed), "candidate_id", "left_semi").select(*scores.columns)


def best_scores(scores: DataFrame, version: str = SCORE_VERSION) -> DataFrame:
    """One row per (job_global_id, candidate_id) with its highest non-NULL score of ``version``.

    The aggregation shuffles on both columns, so a hot posting spreads over many tasks, and it runs
    a partial aggregate before the shuffle.
    """
    return (scores.filter((F.col("version") == F.lit(version)) & F.col("score").isNotNull())
            .groupBy("job_global_id", "candidate_id").agg(F.max("score").alias("score")))


def rank_order():
    return [F.col("score").desc(), F.col("candidate_id").asc()]


def top_k(pairs: DataFrame, k: int, rank_col: str = "rec_rank") -> DataFrame:
    """The ``k`` best pairs per posting with dense ranks 1..k.

    ``row_number() <= k`` becomes a WindowGroupLimit, which cuts each posting to k rows in every map
    task before the shuffle, so a hot posting sends at most k rows per task to its reducer.
    """
    w = Window.partitionBy("job_global_id").orderBy(*rank_order())
    return pairs.withColumn(rank_col, F.row_number().over(w).cast("bigint")).filter(F.col(rank_col) <= k)


def rank_all(pairs: DataFrame, rank_col: str = "rank_all") -> DataFrame:
    """Rank every pair of a posting without a limit, without sorting a hot posting in one task.

    rank = (pairs of the posting with a higher score) + (position among equal scores by ID). The
    first term comes from a per-(posting, score) histogram, which is small per posting; the second
    is a window over (posting, score) groups, which splits a hot posting by score value.
    """
    hist = pairs.groupBy("job_global_id", "score").agg(F.count("*").alias("n_at_score"))
    higher = Window.partitionBy("job_global_id").orderBy(F.col("score").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select("job_global_id", "score",
                          F.coalesce(F.sum("n_at_score").over(higher), F.lit(0)).alias("n_higher"))
    ties = Window.partitionBy("job_global_id", "score").orderBy(F.col("candidate_id").asc())
    ranked = pairs.withColumn("tie_pos", F.row_number().over(ties)).join(offsets, ["job_global_id", "score"])
    return ranked.withColumn(rank_col, (F.col("n_higher") + F.col("tie_pos")).cast("bigint")) \
        .drop("n_higher", "tie_pos")


def eligible_pairs(keys: DataFrame | None, scores: DataFrame, users: DataFrame, applications: DataFrame,
                   jobs: DataFrame, ledger: DataFrame, staff: DataFrame,
                   allowed: list[str] | None = None, version: str = SCORE_VERSION) -> DataFrame:
    """Eligible (job_global_id, candidate_id, score) of the given keys (every scored posting if None).

    Exclusions apply as two anti-joins: applicant and ledger pairs on both columns, staff on the
    candidate alone, so the posting x staff product is never built.
    """
    if keys is not None:
        scores = scores.join(keys.select("job_global_id"), "job_global_id", "left_semi")
    # Dealing by both columns spreads a posting with very many scores over all tasks.
    best = best_scores(scores.repartition("job_global_id", "candidate_id"), version)
    people = allowed_candidates(users, allowed).join(staff_ids(staff), "candidate_id", "left_anti")
    best = best.join(people, "candidate_id", "left_semi")
    if keys is None:
        keys = best.select("job_global_id").distinct()
    hist = history_pairs(keys, applications, jobs, users, ledger)
    return best.join(hist, ["job_global_id", "candidate_id"], "left_anti") \
        .select("job_global_id", "candidate_id", "score")


def recommendations(job_config_known: DataFrame, eligible: DataFrame, run_date: str,
                    limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` best eligible candidates per known key with its routing fields and run date."""
    ranked = top_k(eligible, limit)
    routing = job_config_known.select("job_global_id", "sent_by", "name", "cc")
    return ranked.join(routing, "job_global_id").select(
        "job_global_id", "candidate_id", "rec_rank", "score", "sent_by", "name", "cc",
        F.to_date(F.lit(run_date)).alias("recommend_at"))


def topk_scores(scores: DataFrame, k: int = DEFAULT_LIMIT, version: str = SCORE_VERSION) -> DataFrame:
    """The ``k`` highest-scored distinct candidates of every posting in the score table."""
    return top_k(best_scores(scores, version), k, "score_rank") \
        .select("job_global_id", "candidate_id", "score", "score_rank")


def eligible_pool_sizes(scores: DataFrame, users: DataFrame, applications: DataFrame, jobs: DataFrame,
                        ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """Eligible candidates per scored posting, 0 included, requested or not."""
    elig = eligible_pairs(None, scores, users, applications, jobs, ledger, staff)
    counts = elig.groupBy("job_global_id").agg(F.count("*").alias("n"))
    posts = scores.select("job_global_id").distinct()
    return posts.join(counts, "job_global_id", "left") \
        .select("job_global_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_eligible"))


def job_shortfall(keys: DataFrame, scores: DataFrame, users: DataFrame, applications: DataFrame,
                  jobs: DataFrame, ledger: DataFrame, staff: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Known keys that cannot fill ``limit`` candidates, with the count left after each filter."""
    scored = best_scores(scores.join(keys.select("job_global_id"), "job_global_id", "left_semi"))
    nat_ok = scored.join(allowed_candidates(users), "candidate_id", "left_semi")
    elig = eligible_pairs(keys, scores, users, applications, jobs, ledger, staff)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("job_global_id").agg(F.count("*").alias(name))

    z = F.lit(0).cast("bigint")
    out = (keys.select("job_global_id")
           .join(count(scored, "s"), "job_global_id", "left")
           .join(count(nat_ok, "o"), "job_global_id", "left")
           .join(count(elig, "e"), "job_global_id", "left"))
    out = out.select("job_global_id", F.coalesce("s", z).alias("n_scored"),
                     F.coalesce("o", z).alias("n_nationality_ok"), F.coalesce("e", z).alias("n_eligible"))
    return out.filter(F.col("n_eligible") < limit).withColumn(
        "shortfall", (F.lit(limit) - F.col("n_eligible")).cast("bigint"))


def score_duplicates(scores: DataFrame, version: str = SCORE_VERSION) -> DataFrame:
    """Pairs scored two or more times under ``version``, with their score spread."""
    g = scores.filter(F.col("version") == F.lit(version)).groupBy("job_global_id", "candidate_id").agg(
        F.count("*").alias("n_rows"), F.countDistinct("score").alias("n_scores"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return g.filter(F.col("n_rows") >= 2).select(
        "job_global_id", "candidate_id", F.col("n_rows").cast("bigint"), F.col("n_scores").cast("bigint"),
        "min_score", "max_score", (F.col("n_scores") > 1).alias("conflicting"))


def pool_runway(keys: DataFrame, eligible: DataFrame, ledger_pairs: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per known key: people already sent (distinct ledger candidates), people still eligible, and
    how many more full runs of ``limit`` the eligible pool can fill."""
    sent = ledger_pairs.groupBy("job_global_id").agg(F.countDistinct("candidate_id").alias("s"))
    left = eligible.groupBy("job_global_id").agg(F.count("*").alias("e"))
    z = F.lit(0).cast("bigint")
    out = keys.select("job_global_id").join(sent, "job_global_id", "left").join(left, "job_global_id", "left")
    out = out.select("job_global_id", F.coalesce("s", z).cast("bigint").alias("n_sent"),
                     F.coalesce("e", z).cast("bigint").alias("n_eligible"))
    return out.withColumn("full_runs_left", F.floor(F.col("n_eligible") / F.lit(limit)).cast("bigint")) \
        .withColumn("last_run_size", (F.col("n_eligible") % F.lit(limit)).cast("bigint"))


def score_version_quality(scores: DataFrame, applicants: DataFrame) -> DataFrame:
    """Per scoring version, the chance that an applicant scores higher than another person of the same posting.

    People are counted per score value first, so each applicant is compared with all others through running
    sums over a posting's distinct scores, never pair by pair. Ties count one half.
    """
    pair = ["job_global_id", "candidate_id"]
    best = scores.filter(F.col("score").isNotNull()).groupBy("version", *pair).agg(F.max("score").alias("score"))
    applied = applicants.select(*pair).distinct().withColumn("hit", F.lit(1))
    values = best.join(applied, pair, "left").groupBy("version", "job_global_id", "score").agg(
        F.count("hit").alias("hits"), (F.count("*") - F.count("hit")).alias("misses"))
    posting = Window.partitionBy("version", "job_global_id")
    lower = F.coalesce(F.sum("misses").over(posting.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    each = values.select("version", "hits", (F.col("hits") * F.sum("misses").over(posting)).alias("compared"),
                         (F.col("hits") * (2 * lower + F.col("misses"))).alias("halves"))
    total = each.groupBy("version").agg(F.sum("hits").alias("n_hits"), F.sum("compared").alias("n_compared"), F.sum("halves").alias("halves"))
    return total.select("version", "n_hits", "n_compared",
                        F.when(F.col("n_compared") > 0, F.col("halves") / 2 / F.col("n_compared")).alias("auc"))
