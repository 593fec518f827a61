-- Postings per recommended person.
SELECT candidate_id, CAST(count(DISTINCT job_id) AS BIGINT) AS n_postings, CAST(count(*) AS BIGINT) AS n_rows,
       min(recommend_at) AS first_at, max(recommend_at) AS last_at
FROM ledger_decoded WHERE candidate_id IS NOT NULL GROUP BY candidate_id
