-- Run-2: ranks 101 to 200 of run-1's ranking, renumbered.
SELECT job_global_id, candidate_id, rank_all - 100 AS rec_rank, score FROM eligible_ranked
WHERE rank_all > 100 AND rank_all <= 200
