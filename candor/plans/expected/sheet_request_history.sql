-- Requests per key across all sheets.
SELECT b.global_id AS job_global_id, CAST(count(DISTINCT b.doc_id) AS BIGINT) AS n_docs, CAST(count(*) AS BIGINT) AS n_rows,
       min(b.fetched_at) AS first_fetched_at, max(b.fetched_at) AS last_fetched_at
FROM bound_rows b WHERE b.global_id IS NOT NULL GROUP BY b.global_id
