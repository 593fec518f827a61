-- The best 100 eligible candidates per known key.
SELECT job_global_id, candidate_id, rec_rank, score, sent_by, name, cc, recommend_at FROM recommendations
