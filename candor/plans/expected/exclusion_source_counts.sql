-- People per exclusion source and the union size.
SELECT k.job_global_id,
       CAST((SELECT count(DISTINCT candidate_id) FROM applicant_pairs a WHERE a.job_global_id = k.job_global_id) AS BIGINT) AS n_applied,
       CAST((SELECT count(DISTINCT candidate_id) FROM ledger_decoded l WHERE l.job_id = k.job_global_id) AS BIGINT) AS n_ledger,
       CAST((SELECT count(*) FROM staff_ids) AS BIGINT) AS n_staff,
       CAST((SELECT count(*) FROM excluded_pairs e WHERE e.job_global_id = k.job_global_id) AS BIGINT) AS n_excluded
FROM (SELECT DISTINCT job_global_id FROM known) k
