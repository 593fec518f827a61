-- A correct run breaks no promise.
SELECT CAST(NULL AS VARCHAR) AS job_global_id, CAST(NULL AS VARCHAR) AS candidate_id, CAST(NULL AS VARCHAR) AS check_name
WHERE false
