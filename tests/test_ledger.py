"""Ledger upkeep: compaction follows the raw ledger, merges are idempotent upserts."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from builders import HEADER, T0, rows, sheet, write_tables

from candor.operators.ledger import compact
from candor.plans import maintenance
from candor.plans.ledger_table import LedgerTable

# Postings and people below are made up for the tests.

COLS = ["job_id", "candidate_id", "first_recommended_at", "last_recommended_at", "n_rows", "n_dates"]


def test_compaction_is_rebuilt_when_ledger_rows_arrive(spark, scratch):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 9)
    ledger = [("j1", d1, '"u1"'), ("j1", d1, '"u1"'), ("j1", d2, '"u1"'), ("j1", d1, '"u2"'), ("j2", d1, "oops")]
    root = write_tables(spark, scratch, candidate_recs=ledger)
    assert rows(maintenance.ledger_compaction(spark, root), *COLS) == [
        ("j1", "u1", d1, d2, 3, 2), ("j1", "u2", d1, d1, 1, 1)]
    assert rows(maintenance.repeat_recommendations(spark, root), "candidate_id", "kind") == [("u1", "later_run")]
    extra = pa.table({"job_id": ["j1"], "recommend_at": pa.array([d2], pa.date32()), "candidate_id": ['"u2"']})
    pq.write_table(extra, f"{root}/candidate_recs.parquet/part-1.parquet")
    assert rows(maintenance.ledger_compaction(spark, root), *COLS) == [
        ("j1", "u1", d1, d2, 3, 2), ("j1", "u2", d1, d2, 2, 2)]


def _sent(spark, *sent):
    return spark.createDataFrame(list(sent), "job_id string, recommend_at date, candidate_id string")


def test_merge_inserts_new_pairs_and_updates_existing_ones(spark, scratch):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 2, 1)
    table = LedgerTable(spark, scratch)
    assert table.read().collect() == []
    table.merge("ledger", _sent(spark, ("j1", d1, "u1"), ("j1", d2, "u1")))
    table.merge("run", _sent(spark, ("j1", d3, "u1"), ("j2", d3, "u2"), ("j1", d2, "u1")))
    assert rows(table.read(), *COLS) == [("j1", "u1", d1, d3, 4, 3), ("j2", "u2", d3, d3, 1, 1)]


def test_known_dates_between_the_first_and_the_last_count_once(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (1, 5, 9)]
    table = LedgerTable(spark, scratch)
    table.merge("ledger", _sent(spark, *[("j1", d, "u1") for d in days]))
    table.merge("late", _sent(spark, ("j1", days[1], "u1")))
    assert rows(table.read(), *COLS) == [("j1", "u1", days[0], days[2], 4, 3)]


def test_runs_merged_in_turn_all_stay(spark, scratch):
    ledger = [(f"j{i % 40}", dt.date(2024, 1, 1 + i % 5), f"u{i % 7}") for i in range(300)]
    more = [[("j1", dt.date(2024, 2, run), f"u{i}") for i in range(5)] for run in (1, 2)]
    table = LedgerTable(spark, scratch, buckets=8)
    for name, batch in [("ledger", ledger), ("run-1", more[0]), ("run-2", more[1]), ("run-1", more[0]), ("none", [])]:
        table.merge(name, _sent(spark, *batch))
    assert rows(table.read(), *COLS) == rows(compact(_sent(spark, *ledger, *more[0], *more[1])), *COLS)


def test_a_merge_leaves_the_files_of_other_postings(spark, scratch):
    table = LedgerTable(spark, scratch, buckets=8)
    table.merge("ledger", _sent(spark, *[(f"j{i}", dt.date(2024, 1, 1), "u1") for i in range(60)]))
    before = table.manifest().folders
    table.merge("run", _sent(spark, ("j1", dt.date(2024, 1, 2), "u1"), ("j1", dt.date(2024, 1, 2), "u2")))
    after = table.manifest().folders
    assert len(before) == len(after) == 8
    assert sum(before[b] != after[b] for b in before) == 1


def test_a_merge_cut_off_before_its_manifest_does_not_count(spark, scratch, monkeypatch):
    day = dt.date(2024, 1, 1)
    table = LedgerTable(spark, scratch)
    table.merge("ledger", _sent(spark, ("j1", day, "u1")))
    with monkeypatch.context() as patched:
        patched.setattr(table.manifests, "write", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            table.merge("run", _sent(spark, ("j1", day, "u2")))
    assert rows(table.read(), "candidate_id") == [("u1",)]
    table.merge("run", _sent(spark, ("j1", day, "u2")))
    assert rows(table.read(), *COLS) == [("j1", "u1", day, day, 1, 1), ("j1", "u2", day, day, 1, 1)]


def test_merging_a_run_twice_changes_nothing(spark, scratch):
    jobs = [(1, "j1", "t", T0)]
    users = [(i, f"u{i}", "", T0) for i in range(5)]
    scores = [("j1", f"u{i}", i, "v1.2") for i in range(5)]
    docs = [(1, T0, sheet([HEADER, ["j1", "s"]]))]
    root = write_tables(spark, scratch, jobs=jobs, users=users, match_scores=scores, sheet_docs=docs,
                        candidate_recs=[("j1", dt.date(2024, 1, 1), '"u4"')])
    first = rows(maintenance.ledger_merge(spark, root), *COLS)
    assert len(first) == 5 and ("j1", "u4", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1, 1) in first
    assert rows(maintenance.ledger_merge(spark, root), *COLS) == first
