-- First application time per applicant pair.
SELECT job_global_id, candidate_id, min(created_at) AS first_applied_at
FROM applicant_pairs WHERE candidate_id IS NOT NULL GROUP BY job_global_id, candidate_id
