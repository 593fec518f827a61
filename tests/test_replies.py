"""Recommender replies: status, falsy IDs, clean-up, job status and batch inference."""

from __future__ import annotations

import datetime as dt
import json
import random

from builders import HEADER, SCHEMAS, T0, rows, sheet, write_tables

from candor.operators.replies import failed_stretches
from candor.plans import batch

# Reply bodies below are made up for the tests, including the deliberately broken ones.


def _reply(*ids, **extra):
    body = {"recommended_users": [{"global_id": i, "score": 0.5} for i in ids]}
    body.update(extra)
    return json.dumps(body)


def _case(spark, scratch, replies):
    docs = [(1, T0, sheet([HEADER, ["j1", "s"], ["j2", "t"], ["j3", "u"], ["zz", "v"]]))]
    jobs = [(1, "j1", "t", T0), (2, "j2", "t", T0), (3, "j3", "t", T0)]
    users = [(1, "u1", "", T0), (2, "u2", "", T0)]
    apps = [(1, 1, 2, "applied", T0)]
    staff = [("s1", "a@staff.example.com")]
    rr = [(i + 1, 1, job, status, T0, body) for i, (job, status, body) in enumerate(replies)]
    return write_tables(spark, scratch, sheet_docs=docs, jobs=jobs, users=users, job_applications=apps,
                        staff_emails=staff, rec_responses=rr)


def test_status_and_falsy_ids(spark, scratch):
    falsy = json.dumps({"recommended_users": [{"global_id": "u1"}, {"global_id": ""}, {"global_id": None}, {},
                                              {"global_id": 0}, {"global_id": False}, {"global_id": "0"},
                                              {"global_id": 12345}, {"global_id": " u1 "}]})
    replies = [("j1", 200, falsy), ("j1", 500, "Internal Server Error"), ("j2", 200, "{}"),
               ("j2", 200, '{"recommended_users": null}'), ("j3", 200, '{"recommended_users": [{"glo'),
               ("j3", 200, '{"recommended_users": [{"global_id": "u1"}, 7]}'), ("j3", 200, "[]"),
               ("j3", 200, '{"recommended_users": {"global_id": "u1"}}')]
    root = _case(spark, scratch, replies)
    got = rows(batch.response_status(spark, root), "response_id", "status", "n_candidates", "reason")
    assert got == [(1, "ok", 4, None), (2, "failed", 0, "http"), (3, "ok", 0, None), (4, "failed", 0, "bad_list"),
                   (5, "failed", 0, "bad_json"), (6, "failed", 0, "bad_entry"), (7, "failed", 0, "bad_json"),
                   (8, "failed", 0, "bad_list")]
    cands = rows(batch.response_candidates(spark, root), "response_id", "pos", "candidate_id")
    assert cands == [(1, 1, "u1"), (1, 7, "0"), (1, 8, "12345"), (1, 9, " u1 ")]
    entries = rows(batch.response_entries(spark, root), "response_id", "pos")
    assert (6, 2) in entries and len([e for e in entries if e[0] == 1]) == 9


def test_failed_stretches_equal_a_plain_loop(spark):
    rng = random.Random(4)
    seconds = [rng.randrange(60) for _ in range(200)]
    replies = [(i, 1, f"j{rng.randrange(6)}", rng.choice([200, 500, 500]), T0 + dt.timedelta(seconds=s), "{}") for i, s in enumerate(seconds)]
    expected, last = [], {}
    for i, _, job, status, at, _ in sorted(replies, key=lambda r: (r[4], r[0])):
        if status == 200:
            if last.get(job):
                last[job][5] = at
            last[job] = None
        elif last.get(job):
            last[job][3:5] = [at, last[job][4] + 1]
        else:
            last[job] = [i, job, at, at, 1, None]
            expected.append(last[job])
    found = failed_stretches(spark.createDataFrame(replies, SCHEMAS["rec_responses"]))
    assert rows(found, *found.columns) == sorted(map(tuple, expected))
