"""Recommendations for all postings at once in which no person is sent for too many of them.

Going through all pairs from the best to the worst, a pair is kept while its posting and its person both have
places left. That order need not be walked pair by pair: a pair that is among the best open ones of its posting
*and* of its person, counted up to the places each has left, is kept whatever happens elsewhere. So each round
keeps all such pairs at once, takes their places away, and drops the pairs of postings and people that are full.
Every round keeps at least the best open pair, and in practice most pairs.

A round ranks with ``WindowGroupLimit``, which cuts every posting and person to its places before the shuffle, so a
posting with very many scores sends few rows from each task. Rounds are written below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candor.operators.selection import DEFAULT_LIMIT, rank_order
from candor.session import checkpoint_root

POSTINGS_PER_PERSON = 3

PAIR = ["job_global_id", "candidate_id"]


def _order() -> list[Column]:
    """The order in which pairs are served: by score, then person, then posting."""
    return [*rank_order(), F.col("job_global_id").asc()]


def _first_open(open_pairs: DataFrame, kept: DataFrame | None, side: str, places: int) -> DataFrame:
    """The open pairs that rank within the places which their posting or person (``side``) has left."""
    ranked = open_pairs.withColumn("at", F.row_number().over(Window.partitionBy(side).orderBy(*_order()))).filter(F.col("at") <= places)
    if kept is not None:
        used = kept.groupBy(side).agg(F.count("*").alias("used"))
        ranked = ranked.join(used, side, "left").filter(F.col("at") <= places - F.coalesce("used", F.lit(0)))
    return ranked.select(*PAIR, "score")


def spread(pairs: DataFrame, limit: int = DEFAULT_LIMIT, per_person: int = POSTINGS_PER_PERSON) -> DataFrame:
    """The kept pairs of ``pairs`` (job_global_id, candidate_id, score; each pair once) with ``rec_rank`` per posting.

    A posting gets at most ``limit`` people and a person at most ``per_person`` postings. Needs ``spark.checkpoint.dir``.
    """
    spark = pairs.sparkSession
    folder = f"{checkpoint_root(spark)}/spreading/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    open_pairs, kept, number = stored(pairs.select(*PAIR, "score"), "open-0"), None, 0
    while not open_pairs.isEmpty():
        number += 1
        best = _first_open(open_pairs, kept, "job_global_id", limit)
        chosen = stored(best.join(_first_open(open_pairs, kept, "candidate_id", per_person).select(*PAIR), PAIR, "left_semi"), f"kept-{number}")
        kept = chosen if kept is None else kept.unionByName(chosen)
        for side, places in (("job_global_id", limit), ("candidate_id", per_person)):
            full = kept.groupBy(side).agg(F.count("*").alias("used")).filter(F.col("used") >= places).select(side)
            open_pairs = open_pairs.join(full, side, "left_anti")
        open_pairs = stored(open_pairs.join(chosen.select(*PAIR), PAIR, "left_anti"), f"open-{number}")
    if kept is None:
        kept = open_pairs
    rank = Window.partitionBy("job_global_id").orderBy(*rank_order())
    return kept.select(*PAIR, F.row_number().over(rank).cast("bigint").alias("rec_rank"), "score")
