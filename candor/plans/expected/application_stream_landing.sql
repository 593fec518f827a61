-- Each application once, with the public IDs of its posting and person, and which of the two is missing.
, applied AS (SELECT DISTINCT id, job_id, user_id FROM job_applications)
SELECT a.id, j.global_id AS job_global_id, u.global_id AS candidate_id,
       CASE WHEN j.id IS NULL AND u.id IS NULL THEN 'both' WHEN j.id IS NULL THEN 'job' WHEN u.id IS NULL THEN 'user' END AS waiting_for
FROM applied a LEFT JOIN jobs j ON j.id = a.job_id LEFT JOIN users u ON u.id = a.user_id
