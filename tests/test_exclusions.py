"""Exclusion sets: sources, pooling of shared IDs, NULLs, opaque IDs, arrays against rows."""

from __future__ import annotations

import json

import pytest
from builders import HEADER, T0, rows, sheet, write_tables
from candor.plans import batch

# Posting keys, people and staff below are made up for the tests.


def _case(spark, scratch, keys, **tables):
    docs = [(1, T0, sheet([HEADER] + [[k, "s"] for k in keys]))]
    return write_tables(spark, scratch, sheet_docs=docs, **tables)


def _enc(s):
    return json.dumps(s)


def test_union_of_applicants_ledger_and_staff_sorted(spark, scratch):
    jobs = [(1, "j1", "t", T0), (2, "j2", "t", T0), (3, "j1", "t", T0)]
    users = [(10, "u1", "Malaysian", T0), (11, "u2", "", T0), (12, None, "", T0), (13, "u5", "", T0)]
    apps = [(100, 1, 10, "applied", T0), (101, 3, 11, "hired", T0), (102, 1, 12, "applied", T0),
            (103, 1, 999, "applied", T0), (104, 999, 10, "applied", T0), (101, 3, 11, "hired", T0),
            (105, 2, 13, "applied", T0)]
    ledger = [("j1", T0.date(), _enc("u2")), ("j1", T0.date(), _enc("u3")), ("j2", T0.date(), _enc("u9")),
              ("j1", T0.date(), "not json")]
    staff = [("u3", "a@staff.example.com"), ("u4", "b@staff.example.com"), (None, "c@staff.example.com"),
             ("u4", "b@staff.example.com")]
    root = _case(spark, scratch, ["j1", "j3"], jobs=jobs, users=users, job_applications=apps,
                 candidate_recs=ledger, staff_emails=staff)
    sets = rows(batch.exclusion_sets(spark, root), "job_global_id", "n_excluded", "excluded_ids")
    assert sets == [("j1", 4, ["u1", "u2", "u3", "u4"])]
    pairs = rows(batch.exclusion_pairs(spark, root), "job_global_id", "candidate_id")
    assert pairs == [("j1", "u1"), ("j1", "u2"), ("j1", "u3"), ("j1", "u4")]
    counts = rows(batch.exclusion_source_counts(spark, root), "n_applied", "n_ledger", "n_staff", "n_excluded")
    assert counts == [(2, 2, 2, 4)]
    hist = rows(batch.job_histories(spark, root), "applied", "recommended")
    assert hist == [(["u1", "u2", "u2"], ["u2", "u3"])]
    assert rows(batch.flagship_exclusions(spark, root), "excluded_ids_text") == [("u1,u2,u3,u4",)]


def test_known_key_with_nobody_to_exclude_has_empty_set(spark, scratch):
    root = _case(spark, scratch, ["j1"], jobs=[(1, "j1", "t", T0)])
    got = batch.exclusion_sets(spark, root).collect()
    assert [(r["n_excluded"], r["excluded_ids"]) for r in got] == [(0, [])]
    assert json.loads(batch.recommend_requests(spark, root).collect()[0]["request"]) == {
        "global_id": "j1", "exclude_global_ids": [], "limit": 100, "similar": False, "version": "v1.2",
        "minimum_topk": 100, "nationality": ["Malaysian", ""]}


def test_awkward_ids_survive_whole(spark, scratch):
    awkward = ["a b", "c,d", "o'x", 'q"r', "é\U0001f31f", " pad "]
    ledger = [("j1", T0.date(), _enc(a)) for a in awkward]
    root = _case(spark, scratch, ["j1"], jobs=[(1, "j1", "t", T0)], candidate_recs=ledger)
    ids = batch.exclusion_sets(spark, root).collect()[0]["excluded_ids"]
    assert ids == sorted(awkward)
    back = batch.exclusion_text_roundtrip(spark, root).collect()[0]["ids"]
    assert back == ids
    request = json.loads(batch.recommend_requests(spark, root).collect()[0]["request"])
    assert request["exclude_global_ids"] == ids


@pytest.mark.parametrize("query", ["exclusion_sets", "flagship_exclusions", "recommend_requests", "exclusion_text_roundtrip", "exclusion_pairs"])
def test_whole_lists_are_made_in_many_tasks(spark, scratch, query):
    keys = [f"j{i}" for i in range(40)]
    root = _case(spark, scratch, keys, jobs=[(i, k, "t", T0) for i, k in enumerate(keys)], staff_emails=[("s1", "s@staff.example.com")])
    used = getattr(batch, query)(spark, root).rdd.glom().filter(len).count()
    assert used >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_single_posting_with_quote_in_key(spark, scratch):
    jobs = [(1, "o'x", "t", T0)]
    users = [(10, "u1", "", T0)]
    apps = [(100, 1, 10, "applied", T0)]
    scores = [("o'x", "u1", 5, "v1.2")]
    root = _case(spark, scratch, ["o'x"], jobs=jobs, users=users, job_applications=apps, match_scores=scores,
                 staff_emails=[("s1", "s@staff.example.com")])
    assert rows(batch.single_job_exclusions(spark, root), "candidate_id") == [("s1",), ("u1",)]
    assert batch.single_job_exclusions_for(spark, root, "nope").count() == 0


def test_exclusions_as_of_count_late_rows_by_their_dates(spark, scratch):
    import datetime as dt
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 8, 1)
    users = [(10, "u1", "", T0), (11, "u2", "", T0)]
    apps = [(1, 1, 10, "applied", late), (2, 1, 11, "applied", early)]
    ledger = [("j1", late.date(), _enc("u3")), ("j1", early.date(), _enc("u4"))]
    root = _case(spark, scratch, ["j1"], jobs=[(1, "j1", "t", T0)], users=users, job_applications=apps,
                 candidate_recs=ledger)
    assert rows(batch.exclusions_as_of(spark, root), "candidate_id") == [("u2",), ("u4",)]
