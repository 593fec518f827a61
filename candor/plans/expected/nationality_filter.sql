-- Score rows of allowed candidates.
SELECT s.job_global_id, s.candidate_id, s.score, s.version FROM match_scores s
WHERE s.candidate_id IN (SELECT candidate_id FROM allowed_users)
