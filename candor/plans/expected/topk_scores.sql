-- The 100 best-scored candidates of every scored posting.
SELECT job_global_id, candidate_id, score, score_rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY job_global_id ORDER BY score DESC, candidate_id) AS BIGINT) AS score_rank
    FROM best_scores) t WHERE score_rank <= 100
