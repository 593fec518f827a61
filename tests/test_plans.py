"""Physical plans: pushdown, pruning, partial top-k, and no Python in the core path."""

from __future__ import annotations

import re

import pytest
from builders import SCHEMAS, T0, rows

from candor.plans import batch, maintenance, run

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_plan(spark, data_dir):
    plan = _plan(batch.recommendations(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(version), EqualTo(version,v1.2)" in plan or "EqualTo(version,v1.2)" in plan
    # The jobs scan reads two of its four columns.
    assert "ReadSchema: struct<id:bigint,global_id:string>" in plan


def test_exclusion_plan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(batch.exclusion_sets(spark, f"{data_dir}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "title" not in plan and "posted_at" not in plan


def test_single_posting_filter_reaches_scans(spark, data_dir):
    plan = _plan(batch.single_job_exclusions_for(spark, f"{data_dir}/sf0.01", "some-id"))
    assert "EqualTo(global_id,some-id)" in plan and "EqualTo(job_id,some-id)" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = sorted(tuple(r) for r in batch.eligible_scores(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = sorted(tuple(r) for r in batch.eligible_scores(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_full_ranking_never_sorts_a_whole_posting_by_candidate(spark, data_dir):
    plan = _plan(batch.eligible_scores(spark, f"{data_dir}/sf0.01"))
    windows = [re.sub(r"#\d+L?", "", line) for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2
    for line in windows:
        # Either the tie window over (posting, score) groups, or the histogram window whose rows are
        # one per (posting, score) and which orders by score alone.
        assert "candidate_id ASC" not in line or "[job_global_id, score]" in line


def _over(plan: str, node: str) -> list[str]:
    """Lines of the operators that take in what each ``node`` of a plan puts out."""
    lines = [(re.match(r"[ :+\-]*", line).end(), line) for line in plan.splitlines()]
    found = []
    for at, (depth, line) in enumerate(lines):
        if line[depth:].lstrip("*(0123456789) ").startswith(node):
            for above, text in reversed(lines[:at]):
                if above < depth:
                    depth = above
                    found.append(text)
    return found


@pytest.mark.parametrize("query", [batch.exclusion_pairs, batch.exclusion_sets, batch.exclusions_as_of, batch.flagship_exclusions,
                                   batch.recommend_requests, batch.exclusion_text_roundtrip,
                                   maintenance.exclusion_refresh])
def test_all_staff_of_all_postings_are_never_shuffled(spark, data_dir, query):
    over = _over(_plan(query(spark, f"{data_dir}/sf0.01")), "BroadcastNestedLoopJoin")
    assert over and not any(node in line for line in over for node in ("Exchange", "Sort ", "HashAggregate"))


def test_the_ledger_is_not_broadcast_to_a_run(spark):
    outbox = spark.createDataFrame([("j1", T0.date(), "u1"), ("j1", T0.date(), "u2")], "job_global_id string, recommend_at date, candidate_id string")
    ledger = spark.createDataFrame([("j1", T0.date(), '"u1"')], SCHEMAS["candidate_recs"]).localCheckpoint()
    fresh = run._ledger_rows(outbox, ledger)
    assert "SortMergeJoin" in _plan(fresh) and "Broadcast" not in _plan(fresh)
    assert rows(fresh, "job_id", "candidate_id") == [("j1", '"u2"')]
