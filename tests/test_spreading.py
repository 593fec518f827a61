"""Spread recommendations equal a walk through all pairs from the best to the worst."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from builders import rows

from candor.operators.spreading import spread

SCHEMA = "job_global_id string, candidate_id string, score bigint"
COLUMNS = ["job_global_id", "candidate_id", "rec_rank", "score"]


def one_by_one(pairs, limit, per_person):
    postings, people, kept = Counter(), Counter(), []
    for job, person, score in sorted(pairs, key=lambda p: (-p[2], p[1], p[0])):
        if postings[job] < limit and people[person] < per_person:
            postings[job] += 1
            people[person] += 1
            kept.append((job, person, postings[job], score))
    return sorted(kept)


@pytest.mark.parametrize("seed", range(5))
def test_equals_the_sequential_definition(spark, seed):
    rng = random.Random(seed)
    n_jobs, n_people, top = [(12, 40, 5), (30, 8, 1000), (4, 200, 3), (25, 25, 1), (1, 50, 9)][seed]
    pairs = [(f"j{j}", f"u{u}", rng.randint(0, top)) for j in range(n_jobs) for u in range(n_people) if rng.random() < 0.5 or j == 0]
    limit, per_person = rng.choice([(3, 1), (5, 3), (10, 2)])
    assert rows(spread(spark.createDataFrame(pairs, SCHEMA), limit, per_person), *COLUMNS) == one_by_one(pairs, limit, per_person)


def test_a_place_given_up_goes_to_the_next_person(spark):
    pairs = [("j1", "star", 9), ("j2", "star", 8), ("j2", "next", 1)]
    assert rows(spread(spark.createDataFrame(pairs, SCHEMA), 1, 1), *COLUMNS) == [("j1", "star", 1, 9), ("j2", "next", 1, 1)]


def test_no_pairs(spark):
    assert spread(spark.createDataFrame([], SCHEMA)).collect() == []
