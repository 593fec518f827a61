-- Ledger pairs the exclusion rules should have stopped.
SELECT c.job_id, c.candidate_id, c.first_recommended_at,
       CASE WHEN c.candidate_id IN (SELECT candidate_id FROM staff_ids) THEN 'staff' ELSE 'applied_before' END AS reason
FROM ledger_compacted c LEFT JOIN application_dates a ON a.job_id = c.job_id AND a.candidate_id = c.candidate_id
WHERE c.candidate_id IN (SELECT candidate_id FROM staff_ids) OR a.first_applied < c.first_recommended_at
