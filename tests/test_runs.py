"""Runs with sinks: outbox and ledger agree, retries add nothing, restarts converge, runs never repeat."""

from __future__ import annotations

import datetime as dt
import json

from builders import HEADER, T0, sheet, write_tables

from candor.functions.json_ids import decode_json_id
from candor.operators.audits import audit_outbox
from candor.plans import maintenance, run
from candor.plans.store import AttemptStore
from candor.sources.tables import Tables

# Postings, people and routing fields below are made up for the tests.


def _case(spark, scratch, n_people=230):
    docs = [(1, T0, sheet([HEADER, ["j2", "b@example.com", "Bo"], ["j1", "a@example.com", "Ana, \"Al\" é", "x, y"],
                           ["zz", "c"]])),
            (2, T0.replace(month=2), sheet([HEADER, ["j1", "late"], ["j3", "d"]]))]
    jobs = [(1, "j1", "t", T0), (2, "j2", "t", T0), (3, "j3", "t", T0)]
    users = [(i, f"p{i:03d}", "Malaysian" if i % 5 else "Other", T0) for i in range(n_people)]
    scores = [(j, f"p{i:03d}", (i * 37 + k) % 101, "v1.2") for k, j in enumerate(["j1", "j2"]) for i in range(n_people)]
    ledger = [("j1", T0.date(), '"p001"'), ("j1", T0.date(), '"p001"')]
    return write_tables(spark, scratch, sheet_docs=docs, jobs=jobs, users=users, match_scores=scores,
                        candidate_recs=ledger)


def _pairs(df, job="job_global_id", cand="candidate_id"):
    return sorted((r[job], r[cand]) for r in df.collect())


def test_run_outbox_ledger_status_and_retry(spark, scratch):
    root = _case(spark, scratch)
    ws = run.RunWorkspace(spark, root, f"{scratch}/work")
    outbox = run.execute_run(ws, run.RunParams())
    rows = outbox.collect()
    per_job = {}
    for r in rows:
        per_job.setdefault(r["job_global_id"], []).append(r)
    assert set(per_job) == {"j1", "j2"} and all(len(v) == 100 for v in per_job.values())
    # Sheet order is j2 first (row 1), then j1; sends are 10 s apart with no gap between postings.
    ordered = sorted(rows, key=lambda r: r["send_at"])
    assert [r["job_global_id"] for r in ordered[:100]] == ["j2"] * 100
    gaps = {(b["send_at"] - a["send_at"]).total_seconds() for a, b in zip(ordered, ordered[1:])}
    assert gaps == {10.0}
    payload = json.loads(per_job["j1"][0]["payload"])
    assert set(payload) == {"candidate_ids", "job_global_id", "sent_by", "name", "cc"}
    assert (payload["sent_by"], payload["name"], payload["cc"]) == ("late", "", "")
    assert ("j1", "p001") not in _pairs(outbox)

    added = ws.added_rows("run-1")
    assert sorted((r["job_id"], r["candidate_id"]) for r in added.select("job_id", decode_json_id("candidate_id").alias("candidate_id")).collect()) == _pairs(outbox)
    status = {r["job_global_id"]: (r["status"], r["n_recommended"]) for r in ws.status.read("run-1").collect()}
    assert status == {"j1": ("ok", 100), "j2": ("ok", 100), "j3": ("ok", 0), "zz": ("unknown_job", 0)}

    before = ws.ledger().count()
    again = run.execute_run(ws, run.RunParams())
    assert _pairs(again) == _pairs(outbox) and ws.ledger().count() == before
    assert len(AttemptStore(spark, f"{scratch}/work/outbox")._attempts("run-1")) == 1

    second = run.execute_run(ws, run.RunParams(run_id="run-2"))
    assert not set(_pairs(second)) & set(_pairs(outbox))
    assert ws.ledger().count() == before + second.count()


def test_restart_after_any_stop_converges_to_one_copy(spark, scratch):
    root = _case(spark, scratch, n_people=60)
    uninterrupted = run.execute_run(run.RunWorkspace(spark, root, f"{scratch}/clean"), run.RunParams())
    ws = run.RunWorkspace(spark, root, f"{scratch}/restarted")
    for point in run.STOP_POINTS:
        try:
            run.execute_run(ws, run.RunParams(), stop=point)
        except run.RunInterrupted:
            pass
        assert ws.outbox.committed("run-1") is None or _pairs(ws.outbox.read("run-1")) == _pairs(uninterrupted)
    final = run.execute_run(ws, run.RunParams())
    assert sorted(tuple(r) for r in final.drop("payload").collect()) == \
        sorted(tuple(r) for r in uninterrupted.drop("payload").collect())
    added = ws.added_rows("run-1")
    assert added.count() == uninterrupted.count() == added.distinct().count()


def test_successive_runs_match_sequential_runs(spark, scratch):
    root = _case(spark, scratch)
    replay = maintenance.successive_runs(spark, root).collect()
    by_doc = {}
    for r in replay:
        by_doc.setdefault(r["doc_id"], set()).add((r["job_global_id"], r["candidate_id"]))
    assert not by_doc[1] & by_doc[2]
    # The same replay as real runs, one per document, each seeing the earlier runs' ledger rows.
    ws = run.RunWorkspace(spark, root, f"{scratch}/seq")
    docs = Tables(spark, root).read("sheet_docs")
    for doc_id in (1, 2):
        out = run.execute_run(ws, run.RunParams(run_id=f"doc-{doc_id}"), docs=docs.filter(f"doc_id = {doc_id}"))
        assert set(_pairs(out)) == by_doc[doc_id]


def test_audit_reports_each_broken_promise(spark):
    sent = [("a", "p1", 1, 0), ("a", "p2", 2, 10), ("a", "known", 3, 20), ("a", "staff", 4, 30), ("a", "other", 5, 40),
            ("b", "p1", 1, 50), ("b", "p3", 2, 70), ("b", "p4", 3, 80),
            ("c", "p1", 1, 90), ("c", "p1", 2, 100), ("d", "p2", 2, 110), ("e", "p5", 1, 120), ("e", "p6", 2, 120),
            *[("f", f"q{i}", i, 120 + 10 * i) for i in range(1, 7)]]
    start = dt.datetime(2024, 2, 1, 0, 0, 3)
    outbox = spark.createDataFrame([(j, c, r, start + dt.timedelta(seconds=s)) for j, c, r, s in sent],
                                   "job_global_id string, candidate_id string, rec_rank long, send_at timestamp_ntz")
    people = {c: "Malaysian" for _, c, _, _ in sent} | {"other": "Other"}
    users = spark.createDataFrame(list(people.items()), "global_id string, nationality string")
    history = spark.createDataFrame([("a", "known"), ("b", "known")], "job_global_id string, candidate_id string")
    staff = spark.createDataFrame([("staff",)], "candidate_id string")
    found = sorted(tuple(r) for r in audit_outbox(outbox, history, staff, users, limit=5, interval=10).collect())
    assert found == sorted([("a", "known", "excluded"), ("a", "staff", "excluded"), ("a", "other", "not_allowed"), ("b", "p3", "spacing"),
                            ("c", "p1", "repeated"), ("d", "p2", "rank_gap"), ("e", "p6", "spacing"), ("f", "q6", "over_limit")])


def test_daily_run_serves_only_the_newest_valid_sheet(spark, scratch):
    newest = T0.replace(month=3, microsecond=250000)
    docs = [(3, newest, sheet([HEADER, ["j2", "new"], ["zz"]])), (1, newest, sheet([HEADER, ["j1", "tie"]])),
            (2, T0, sheet([HEADER, ["j1", "old"], ["j2", "old"]])), (4, newest.replace(month=4), sheet([["global_id", "name"], ["j1"]]))]
    scores = [(j, f"p{i}", i, "v1.2") for j in ("j1", "j2") for i in range(3)]
    root = write_tables(spark, scratch, sheet_docs=docs, jobs=[(1, "j1", "t", T0), (2, "j2", "t", T0)], match_scores=scores,
                        users=[(i, f"p{i}", "", T0) for i in range(3)])
    first = run.latest_sheet_run(spark, root).orderBy("send_at").collect()
    assert [(r["job_global_id"], r["candidate_id"], r["recommend_at"]) for r in first] == [("j2", f"p{i}", newest.date()) for i in (2, 1, 0)]
    assert [r["send_at"] for r in first] == [newest + dt.timedelta(seconds=10 * i) for i in range(3)]
    assert json.loads(first[0]["payload"])["sent_by"] == "new"
    assert {r["job_global_id"]: r["status"] for r in run.workspace(spark, root, "daily_run").status.read("daily-1").collect()} == {"j2": "ok", "zz": "unknown_job"}
    assert run.latest_sheet_run(spark, root).count() == 3
    assert [tuple(r)[2:] for r in run.workspace(spark, root, "daily_run").history().collect()] == [(1, 3, 3)]


def test_daily_run_without_a_valid_sheet_sends_nothing(spark, scratch):
    assert run.latest_sheet_run(spark, write_tables(spark, scratch, sheet_docs=[(1, T0, "{}")])).isEmpty()


def test_the_next_day_serves_the_new_sheet_and_repeats_nobody(spark, scratch):
    day = dt.timedelta(days=1)
    docs = [(1, T0, sheet([HEADER, ["j9", "old"]])), (2, T0 + day, sheet([HEADER, ["j1", "ann"]])), (3, T0 + 2 * day, sheet([HEADER, ["j1", "bob"], ["j2", "bob"]])),
            (4, T0 + 3 * day, "{}")]
    users = [(i, f"u{i:03}", "", T0) for i in range(150)]
    scores = [("j1", f"u{i:03}", i, "v1.2") for i in range(150)] + [("j2", "u001", 1, "v1.2")]
    root = write_tables(spark, scratch, sheet_docs=docs, jobs=[(1, "j1", "t", T0), (2, "j2", "t", T0)], users=users, match_scores=scores)
    out = run.next_day_run(spark, root).collect()
    assert {(r.run_id, r.recommend_at, r.job_global_id, r.sent_by) for r in out} == {
        ("daily-1", (T0 + day).date(), "j1", "ann"), ("daily-2", (T0 + 2 * day).date(), "j1", "bob"), ("daily-2", (T0 + 2 * day).date(), "j2", "bob")}
    assert len(out) == len({(r.job_global_id, r.candidate_id) for r in out}) == 151
    assert sorted(r.send_at for r in out if r.run_id == "daily-2")[0] == T0 + 2 * day
    assert sorted(map(tuple, run.next_day_run(spark, root).collect())) == sorted(map(tuple, out))
