"""Candidates for postings that no model has scored, learned from past applications.

Two things predict who applies next. People who applied to many postings keep applying, and applicants of a
posting tend to have registered at about the same time. So

    fit = (1 + applications of the person) * (1 + near) / (1 + expected)

``near`` counts the posting's applicants among the person's registration cohort and the two next to it;
``expected`` is how many there would be if the posting's applicants were drawn evenly from all people.
A cohort is ``COHORT`` consecutive internal IDs, which are given in order of registration.

Postings are never paired with all people. Without near applicants, fit orders people alike for every posting,
so the head of that one order is enough for them: as many people as the posting needs, plus one for each person
it excludes. Only cohorts around a posting's own applicants are looked at person by person, and only those people
who fit at least as well as the last of that head are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candor.operators.selection import DEFAULT_LIMIT, SCORE_VERSION, top_k

COHORT = 50
POSTINGS_PER_TASK = 1000


def unscored_postings(jobs: DataFrame, scores: DataFrame, version: str = SCORE_VERSION) -> DataFrame:
    """Distinct global IDs of postings without a non-NULL score of ``version``, as job_global_id."""
    scored = scores.filter((F.col("version") == version) & F.col("score").isNotNull())
    return (jobs.filter(F.col("global_id").isNotNull()).select(F.col("global_id").alias("job_global_id")).distinct()
            .join(scored.select("job_global_id"), "job_global_id", "left_anti"))


def activity(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Per global ID of a person: its registration ``cohort`` and the number of postings applied to."""
    people = users.filter(F.col("global_id").isNotNull()).groupBy(F.col("global_id").alias("candidate_id")) \
        .agg(F.floor(F.min("id") / COHORT).alias("cohort"))
    counts = applied.groupBy("candidate_id").agg(F.count("*").alias("n_applied"))
    return people.join(counts, "candidate_id", "left").fillna(0, ["n_applied"])


def in_order(people: DataFrame) -> DataFrame:
    """Number people from 1 by n_applied descending, then candidate_id ascending, without one global sort.

    People are counted per activity and beginning of their ID first; only these counts are summed in one task.
    """
    group = ["n_applied", "head"]
    people = people.withColumn("head", F.substring("candidate_id", 1, 3))
    before = Window.orderBy(F.col("n_applied").desc(), "head").rowsBetween(Window.unboundedPreceding, -1)
    starts = people.groupBy(*group).agg(F.count("*").alias("n")) \
        .select(*group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("candidate_id"))
    return people.withColumn("place", place).join(starts, group) \
        .select("candidate_id", "n_applied", (F.col("n_before") + F.col("place")).alias("place"))


def best_by_affinity(postings: DataFrame, people: DataFrame, applied: DataFrame, allowed: DataFrame,
                     excluded: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` best people for each posting: job_global_id, rec_rank, candidate_id, fit.

    ``people`` comes from ``activity``; ``applied`` and ``excluded`` hold distinct (job_global_id, candidate_id);
    ``allowed`` lists the people who may be recommended at all.
    """
    ours = applied.join(postings, "job_global_id", "left_semi")
    n_people = people.agg(F.count("*").alias("n_people"))
    size = ours.groupBy("job_global_id").agg(F.count("*").alias("n")).crossJoin(n_people) \
        .select("job_global_id", (F.col("n") * (3 * COHORT) / F.col("n_people")).alias("expected"))
    near = ours.join(people, "candidate_id").groupBy("job_global_id", "cohort").agg(F.count("*").alias("n")) \
        .select("job_global_id", "n", F.explode(F.array(*[F.col("cohort") + step for step in (-1, 0, 1)])).alias("cohort")) \
        .groupBy("job_global_id", "cohort").agg(F.sum("n").alias("near"))
    may = people.join(allowed, "candidate_id", "left_semi")

    barred = excluded.groupBy("job_global_id").agg(F.count("*").alias("n_barred"))
    wanted = postings.join(barred, "job_global_id", "left").join(size, "job_global_id", "left").select(
        "job_global_id", F.coalesce("expected", F.lit(0.0)).alias("expected"), F.lit(0).cast("long").alias("near"),
        (F.coalesce("n_barred", F.lit(0)) + limit).alias("last"))
    order = in_order(may)
    pair = ["job_global_id", "candidate_id"]
    fit = (1 + F.col("n_applied")) * (1 + F.col("near")) / (1 + F.col("expected"))
    anyone = wanted.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), "last"))).join(order, "place")
    # At least ``limit`` of these people are open to the posting, so nobody who fits less than the last of them is needed.
    least = wanted.join(order.withColumnRenamed("place", "last"), "last").select("job_global_id", fit.alias("least"))
    close = near.join(size, "job_global_id").join(least, "job_global_id", "left").join(may, "cohort") \
        .filter(F.col("least").isNull() | (fit >= F.col("least")))

    pairs = close.select(*pair, fit.alias("score")).unionByName(anyone.select(*pair, fit.alias("score")))
    # With more postings there are more tasks, so that what one task holds does not grow.
    tasks = max(int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), postings.count() // POSTINGS_PER_TASK)
    open_pairs = pairs.repartition(tasks, *pair).groupBy(*pair).agg(F.max("score").alias("score")).join(excluded, pair, "left_anti")
    return top_k(open_pairs, limit).select("job_global_id", "rec_rank", "candidate_id", F.col("score").alias("fit"))
