-- Ledger rows added by run-1, once each.
SELECT job_global_id AS job_id, recommend_at, to_json(candidate_id)::VARCHAR AS candidate_id FROM recommendations
