-- Two runs in turn: the best 100 candidates of each posting, then the next 100.
SELECT 'run-' || n AS run_id, DATE '2024-02-01' AS recommend_at, CAST(count(DISTINCT job_global_id) AS BIGINT) AS n_postings,
       CAST(count(job_global_id) AS BIGINT) AS n_messages, CAST(count(job_global_id) AS BIGINT) AS n_ledger_rows
FROM (SELECT unnest([1, 2]) AS n) runs LEFT JOIN eligible_ranked e ON e.rank_all > 100 * (n - 1) AND e.rank_all <= 100 * n
GROUP BY n
