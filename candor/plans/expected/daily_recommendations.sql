-- Daily ledger volume.
SELECT recommend_at, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT job_id) AS BIGINT) AS n_postings,
       CAST(count(DISTINCT candidate_id) AS BIGINT) AS n_candidates,
       CAST(count(DISTINCT CASE WHEN candidate_id IS NOT NULL THEN (job_id, candidate_id) END) AS BIGINT) AS n_pairs
FROM ledger_decoded GROUP BY recommend_at
