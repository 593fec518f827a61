-- The compacted ledger after merging run-1's pairs.
SELECT job_id, candidate_id, first_recommended_at, last_recommended_at, n_rows, n_dates FROM ledger_compacted
UNION ALL
SELECT job_global_id, candidate_id, recommend_at, recommend_at, CAST(1 AS BIGINT), CAST(1 AS BIGINT) FROM recommendations
