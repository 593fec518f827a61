-- Pairs scored more than once under v1.2.
SELECT job_global_id, candidate_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT score) AS BIGINT) AS n_scores,
       min(score) AS min_score, max(score) AS max_score, count(DISTINCT score) > 1 AS conflicting
FROM match_scores WHERE version = 'v1.2' GROUP BY job_global_id, candidate_id HAVING count(*) >= 2
