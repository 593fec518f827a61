-- Ledger pairs sent more than once.
SELECT job_id, candidate_id, n_rows, n_dates, first_recommended_at,
       CASE WHEN n_dates = 1 THEN 'same_day' ELSE 'later_run' END AS kind
FROM ledger_compacted WHERE n_rows > 1
