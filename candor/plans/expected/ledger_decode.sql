-- The ledger with decoded candidate IDs.
SELECT job_id AS job_global_id, recommend_at, candidate_id FROM ledger_decoded
