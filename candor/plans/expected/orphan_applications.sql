-- Applications lost by the exclusion join, by reason.
SELECT reason, CAST(count(*) AS BIGINT) AS n_applications, CAST(count(DISTINCT job_id) AS BIGINT) AS n_jobs
FROM (SELECT a.id, a.job_id,
             CASE WHEN j.id IS NULL AND u.id IS NOT NULL THEN 'missing_job'
                  WHEN j.id IS NOT NULL AND u.id IS NULL THEN 'missing_user'
                  WHEN j.id IS NULL AND u.id IS NULL THEN 'missing_both'
                  WHEN u.global_id IS NULL THEN 'user_without_id' END AS reason
      FROM (SELECT DISTINCT id, job_id, user_id FROM job_applications) a
      LEFT JOIN (SELECT DISTINCT id FROM jobs) j ON j.id = a.job_id
      LEFT JOIN users u ON u.id = a.user_id) x
WHERE reason IS NOT NULL GROUP BY reason
