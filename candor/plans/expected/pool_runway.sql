-- People already sent, people still eligible, and full runs left per known requested key.
SELECT k.job_global_id,
       CAST((SELECT count(DISTINCT l.candidate_id) FROM ledger_decoded l WHERE l.job_id = k.job_global_id) AS BIGINT) AS n_sent,
       CAST((SELECT count(*) FROM eligible e WHERE e.job_global_id = k.job_global_id) AS BIGINT) AS n_eligible,
       CAST((SELECT count(*) FROM eligible e WHERE e.job_global_id = k.job_global_id) // 100 AS BIGINT) AS full_runs_left,
       CAST((SELECT count(*) FROM eligible e WHERE e.job_global_id = k.job_global_id) % 100 AS BIGINT) AS last_run_size
FROM (SELECT DISTINCT job_global_id FROM known) k
