-- The 100 people who fit each unscored posting best, by comparing it with every allowed person.
, past AS (
    SELECT DISTINCT job_global_id, candidate_id FROM applicant_pairs
    WHERE created_at < TIMESTAMP '2024-10-01' AND job_global_id IS NOT NULL AND candidate_id IS NOT NULL
),
people AS (
    SELECT global_id AS candidate_id, min(id) // 50 AS cohort,
           (SELECT count(*) FROM past p WHERE p.candidate_id = u.global_id) AS n_applied
    FROM users u WHERE global_id IS NOT NULL GROUP BY global_id
),
postings AS (
    SELECT DISTINCT global_id AS job_global_id,
           (SELECT count(*) FROM past p WHERE p.job_global_id = j.global_id) * 150 / (SELECT count(*) FROM people)::DOUBLE AS expected
    FROM jobs j WHERE global_id IS NOT NULL AND global_id NOT IN (SELECT job_global_id FROM best_scores WHERE job_global_id IS NOT NULL)
),
cohorts AS (
    SELECT p.job_global_id, u.cohort, count(*) AS n FROM past p JOIN people u ON u.candidate_id = p.candidate_id GROUP BY p.job_global_id, u.cohort
),
near AS (
    SELECT job_global_id, cohort + step AS cohort, sum(n) AS near
    FROM cohorts CROSS JOIN (VALUES (-1), (0), (1)) s(step) GROUP BY job_global_id, cohort + step
),
barred AS (
    SELECT job_global_id, candidate_id FROM past
    UNION SELECT job_id, candidate_id FROM ledger_decoded WHERE recommend_at < DATE '2024-10-01'
),
fits AS (
    SELECT p.job_global_id, u.candidate_id, (1 + u.n_applied) * (1 + coalesce(n.near, 0)) / (1 + p.expected) AS fit
    FROM postings p CROSS JOIN people u LEFT JOIN near n ON n.job_global_id = p.job_global_id AND n.cohort = u.cohort
    WHERE u.candidate_id IN (SELECT candidate_id FROM allowed_users) AND u.candidate_id NOT IN (SELECT candidate_id FROM staff_ids)
      AND NOT EXISTS (SELECT 1 FROM barred b WHERE b.job_global_id = p.job_global_id AND b.candidate_id = u.candidate_id)
)
SELECT job_global_id, rec_rank, candidate_id, fit FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY job_global_id ORDER BY fit DESC, candidate_id) AS BIGINT) AS rec_rank FROM fits) f
WHERE rec_rank <= 100
