-- One row per ledger pair.
SELECT job_id, candidate_id, first_recommended_at, last_recommended_at, n_rows, n_dates FROM ledger_compacted
