-- Daily ledger rows and postings.
SELECT recommend_at, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT job_id) AS BIGINT) AS n_postings
FROM candidate_recs GROUP BY recommend_at
