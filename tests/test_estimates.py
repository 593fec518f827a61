"""Sketch estimates stay within their stated error of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from candor.operators.ledger import decoded
from candor.plans import batch, maintenance
from candor.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r[0]: r[1] for r in batch.exclusion_sets(spark, root).select("job_global_id", "n_excluded").collect()}
    est = {r[0]: r[1] for r in maintenance.approx_exclusion_sizes(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())

    pool = {r[0]: r[1] for r in batch.eligible_pool_sizes(spark, root).collect()}
    pool_est = {r[0]: r[1] for r in maintenance.approx_eligible_pool(spark, root).collect()}
    assert set(pool_est) == set(pool)
    assert all(abs(pool_est[k] - v) <= (0.05 * v if v >= 100 else 5) for k, v in pool.items())

    months = decoded(Tables(spark, root).read("candidate_recs")) \
        .groupBy(F.trunc("recommend_at", "month").alias("m")).agg(F.countDistinct("candidate_id").alias("n"),
                                                                  F.count("*").alias("rows"))
    truth = {r["m"]: (r["n"], r["rows"]) for r in months.collect()}
    reach = {r["month_start"]: (r["n_candidates_est"], r["n_rows"]) for r in maintenance.approx_candidate_reach(spark, root).collect()}
    assert set(reach) == set(truth)
    assert all(abs(reach[m][0] - n) <= 0.05 * n and reach[m][1] == rows_ for m, (n, rows_) in truth.items())
