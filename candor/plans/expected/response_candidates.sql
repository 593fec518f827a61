-- Candidate IDs of usable replies in order.
SELECT response_id, job_global_id, pos, candidate_id FROM response_candidates
