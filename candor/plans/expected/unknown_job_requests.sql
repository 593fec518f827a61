-- Requested keys that match no posting.
SELECT c.job_global_id, CAST((SELECT count(*) FROM config_rows r WHERE r.job_global_id = c.job_global_id) AS BIGINT) AS n_rows,
       EXISTS (SELECT 1 FROM jobs j WHERE j.global_id = trim(c.job_global_id)) AS trimmed_match,
       EXISTS (SELECT 1 FROM jobs j WHERE lower(j.global_id) = lower(trim(c.job_global_id))) AS casefold_match
FROM job_config c WHERE c.job_global_id NOT IN (SELECT global_id FROM jobs)
