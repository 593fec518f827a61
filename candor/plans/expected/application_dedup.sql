-- Distinct applications with orphan flags.
SELECT DISTINCT a.id, a.job_id, a.user_id, a.status, a.created_at,
       a.job_id IN (SELECT id FROM jobs) AS job_found, a.user_id IN (SELECT id FROM users) AS user_found
FROM job_applications a
