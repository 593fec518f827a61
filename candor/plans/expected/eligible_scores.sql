-- All eligible candidates of known keys, ranked.
SELECT job_global_id, candidate_id, score, rank_all FROM eligible_ranked
