-- Distinct decoded candidates and latest date per ledger posting.
SELECT job_id, CAST(count(DISTINCT candidate_id) AS BIGINT) AS n_candidates, max(recommend_at) AS last_recommended_at
FROM ledger_decoded WHERE candidate_id IS NOT NULL GROUP BY job_id
