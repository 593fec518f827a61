-- The exclusion list of the most-scored posting alone.
, target AS (
    SELECT job_global_id AS g FROM match_scores GROUP BY job_global_id
    ORDER BY count(*) DESC, job_global_id LIMIT 1
)
SELECT DISTINCT candidate_id FROM (
    SELECT candidate_id FROM applicant_pairs WHERE job_global_id = (SELECT g FROM target)
    UNION ALL SELECT candidate_id FROM ledger_decoded WHERE job_id = (SELECT g FROM target)
    UNION ALL SELECT candidate_id FROM staff_ids) x
WHERE candidate_id IS NOT NULL AND (SELECT g FROM target) IN (SELECT global_id FROM jobs)
