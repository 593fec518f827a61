-- The ledger after run-1.
SELECT job_id, recommend_at, candidate_id FROM candidate_recs
UNION ALL
SELECT job_global_id, recommend_at, to_json(candidate_id)::VARCHAR FROM recommendations
