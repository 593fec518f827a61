-- Applications by status, for people recommended before applying and for others.
, applied AS (
    SELECT DISTINCT a.id, a.status, a.created_at, j.global_id AS job_id, u.global_id AS candidate_id
    FROM job_applications a JOIN jobs j ON j.id = a.job_id JOIN users u ON u.id = a.user_id
    WHERE j.global_id IS NOT NULL AND u.global_id IS NOT NULL
),
judged AS (
    SELECT CASE WHEN c.first_recommended_at <= CAST(a.created_at AS DATE) THEN 'recommended' ELSE 'organic' END AS source, a.status
    FROM applied a LEFT JOIN ledger_compacted c ON c.job_id = a.job_id AND c.candidate_id = a.candidate_id
)
SELECT source, status, CAST(count(*) AS BIGINT) AS n_applications,
       count(*)::DOUBLE / (sum(count(*)) OVER (PARTITION BY source))::DOUBLE AS share
FROM judged GROUP BY source, status
