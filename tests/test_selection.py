"""Candidate selection: nationality, versions, NULL scores, ties, duplicates, limits and ranks."""

from __future__ import annotations

from builders import HEADER, T0, rows, sheet, write_tables

from candor.plans import batch

# People, postings and scores below are made up for the tests.


def _case(spark, scratch, scores, users=None, **tables):
    docs = [(1, T0, sheet([HEADER, ["j1", "s@example.com", "Ana", "c@example.com"], ["j2", "t"]]))]
    jobs = [(1, "j1", "t", T0), (2, "j2", "t", T0), (3, "j9", "t", T0)]
    users = users or [(i, f"u{i}", "Malaysian", T0) for i in range(1, 10)]
    return write_tables(spark, scratch, sheet_docs=docs, jobs=jobs, users=users, match_scores=scores, **tables)


def test_nationality_matches_exactly_and_null_is_not_blank(spark, scratch):
    users = [(1, "u1", "Malaysian", T0), (2, "u2", "", T0), (3, "u3", "malaysian", T0),
             (4, "u4", "Malaysian ", T0), (5, "u5", None, T0), (6, "u6", "Malaysia", T0),
             (7, "u7", "Other", T0), (8, "u7", "", T0), (9, "u8", "", T0), (10, "u8", "", T0)]
    scores = [("j1", f"u{i}", 10, "v1.2") for i in range(1, 10)] + [("j1", "u1", 10, "v1.2")]
    root = _case(spark, scratch, scores, users)
    kept = rows(batch.nationality_filter(spark, root), "candidate_id")
    assert kept == [("u1",), ("u1",), ("u2",), ("u7",), ("u8",)]
    profile = {r["nationality"]: (r["n_users"], r["allowed"]) for r in batch.nationality_profile(spark, root).collect()}
    assert profile[""] == (4, True) and profile[None] == (1, False) and profile["Malaysian "] == (1, False)


def test_best_score_per_pair_ranked_by_score_then_id(spark, scratch):
    scores = [("j1", "u3", 50, "v1.2"), ("j1", "u1", 50, "v1.2"), ("j1", "u2", 70, "v1.2"),
              ("j1", "u2", 10, "v1.2"), ("j1", "u4", None, "v1.2"), ("j1", "u5", 99, "v1.1"),
              ("j1", "u6", 60, "v1.2"), ("j1", "u6", 60, "v1.2"), ("j9", "u1", 5, "v1.2"),
              ("j1", "nobody", 80, "v1.2")]
    root = _case(spark, scratch, scores)
    got = rows(batch.recommendations(spark, root), "rec_rank", "candidate_id", "score", "sent_by", "name", "cc")
    assert got == [(1, "u2", 70, "s@example.com", "Ana", "c@example.com"),
                   (2, "u6", 60, "s@example.com", "Ana", "c@example.com"),
                   (3, "u1", 50, "s@example.com", "Ana", "c@example.com"),
                   (4, "u3", 50, "s@example.com", "Ana", "c@example.com")]
    dups = rows(batch.score_duplicates(spark, root), "candidate_id", "n_rows", "n_scores", "conflicting")
    assert dups == [("u2", 2, 2, True), ("u6", 2, 1, False)]
    top = rows(batch.topk_scores(spark, root), "job_global_id", "candidate_id", "score_rank")
    assert ("j9", "u1", 1) in top and ("j1", "nobody", 1) in top


def test_excluded_candidates_never_selected_and_shortfall_reports_why(spark, scratch):
    scores = [("j1", f"u{i}", 100 - i, "v1.2") for i in range(1, 9)]
    apps = [(1, 1, 1, "withdrawn", T0)]
    ledger = [("j1", T0.date(), '"u2"'), ("j2", T0.date(), '"u3"')]
    staff = [("u4", "x@staff.example.com")]
    root = _case(spark, scratch, scores, job_applications=apps, candidate_recs=ledger, staff_emails=staff)
    got = [c for (c,) in rows(batch.recommendations(spark, root), "candidate_id")]
    assert got == ["u3", "u5", "u6", "u7", "u8"]
    short = rows(batch.job_shortfall(spark, root), "job_global_id", "n_scored", "n_nationality_ok", "n_eligible", "shortfall")
    assert short == [("j1", 8, 8, 5, 95), ("j2", 0, 0, 0, 100)]
    pool = rows(batch.eligible_pool_sizes(spark, root), "job_global_id", "n_eligible")
    assert pool == [("j1", 5)]


def test_limit_and_full_ranking_agree(spark, scratch):
    scores = [("j1", f"c{i:03d}", i % 7, "v1.2") for i in range(250)]
    users = [(i, f"c{i:03d}", "", T0) for i in range(250)]
    root = _case(spark, scratch, scores, users)
    recs = rows(batch.recommendations(spark, root), "candidate_id", "rec_rank")
    ranked = rows(batch.eligible_scores(spark, root), "candidate_id", "rank_all")
    assert len(recs) == 100 and len(ranked) == 250
    assert sorted(r for r in ranked if r[1] <= 100) == recs
    assert sorted(r for _, r in ranked) == list(range(1, 251))
    sched = batch.send_schedule(spark, root).collect()
    assert sorted(r["seq"] for r in sched) == list(range(1, 101))
