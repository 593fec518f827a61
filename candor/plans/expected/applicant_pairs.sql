-- Applications mapped to public IDs.
SELECT job_global_id, candidate_id FROM applicant_pairs
