-- Per requested key: served or unknown, and messages queued.
SELECT c.job_global_id,
       CASE WHEN c.job_global_id IN (SELECT global_id FROM jobs) THEN 'ok' ELSE 'unknown_job' END AS status,
       CAST((SELECT count(*) FROM recommendations r WHERE r.job_global_id = c.job_global_id) AS BIGINT) AS n_recommended,
       CAST(NULL AS VARCHAR) AS error
FROM job_config c
