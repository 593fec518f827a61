"""Candidates for postings without scores: only people who may be chosen are compared."""

from __future__ import annotations

from candor.operators import affinity

# Postings and people below are made up for the test.


def test_people_who_fit_less_than_enough_others_are_dropped_early(spark, monkeypatch):
    people = [(f"near{i:02}", 1, 0) for i in range(40)] + [("near-active", 1, 9)] + [(f"active{i}", 9, 3) for i in range(8)]
    people = spark.createDataFrame(people, "candidate_id string, cohort long, n_applied long")
    pairs = "job_global_id string, candidate_id string"
    applied = spark.createDataFrame([("j1", "near00")], pairs)
    excluded = spark.createDataFrame([("j1", "near00"), ("j1", "active0")], pairs)
    postings = spark.createDataFrame([("j1",), ("j2",)], "job_global_id string")
    compared, top_k = [], affinity.top_k
    monkeypatch.setattr(affinity, "top_k", lambda found, k: compared.append(found.count()) or top_k(found, k))
    best = affinity.best_by_affinity(postings, people, applied, people.select("candidate_id"), excluded, limit=3).collect()
    got = {k: [r.candidate_id for r in sorted(best, key=lambda r: r.rec_rank) if r.job_global_id == k] for k in ("j1", "j2")}
    assert got == {"j1": ["near-active", "active1", "active2"], "j2": ["near-active", "active0", "active1"]}
    assert compared[0] <= 2 * (3 + 2)  # not the 40 people who registered at the same time but never applied
