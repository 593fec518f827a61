-- However the scores arrive, the lists end as the 100 best eligible candidates per known key.
SELECT job_global_id, candidate_id, rec_rank, score FROM recommendations
