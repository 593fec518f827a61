-- Every applicant's score compared with every other person's of the same posting, per scoring version.
, best AS (
    SELECT version, job_global_id, candidate_id, max(score) AS score,
           EXISTS (SELECT 1 FROM applicant_pairs a WHERE a.job_global_id = m.job_global_id AND a.candidate_id = m.candidate_id) AS hit
    FROM match_scores m WHERE score IS NOT NULL GROUP BY version, job_global_id, candidate_id
),
compared AS (
    SELECT h.version, count(*) AS n, sum(CASE WHEN h.score > o.score THEN 1.0 WHEN h.score = o.score THEN 0.5 ELSE 0.0 END) AS won
    FROM best h JOIN best o ON o.version IS NOT DISTINCT FROM h.version AND o.job_global_id = h.job_global_id AND h.hit AND NOT o.hit
    GROUP BY h.version
)
SELECT b.version, CAST(count(*) FILTER (WHERE b.hit) AS BIGINT) AS n_hits, CAST(coalesce(any_value(c.n), 0) AS BIGINT) AS n_compared,
       CAST(any_value(c.won) AS DOUBLE) / any_value(c.n) AS auc
FROM best b LEFT JOIN compared c ON c.version IS NOT DISTINCT FROM b.version
GROUP BY b.version
