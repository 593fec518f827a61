-- Eligible candidates per scored posting.
SELECT p.job_global_id, CAST(count(b.candidate_id) AS BIGINT) AS n_eligible
FROM (SELECT DISTINCT job_global_id FROM match_scores) p
LEFT JOIN best_scores b ON b.job_global_id = p.job_global_id
     AND b.candidate_id IN (SELECT candidate_id FROM allowed_users)
     AND b.candidate_id NOT IN (SELECT candidate_id FROM staff_ids)
     AND NOT EXISTS (SELECT 1 FROM history_pairs h WHERE h.job_global_id = b.job_global_id AND h.candidate_id = b.candidate_id)
GROUP BY p.job_global_id
