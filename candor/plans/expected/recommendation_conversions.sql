-- Recommended people who applied afterwards, per posting.
SELECT c.job_id, CAST(count(*) AS BIGINT) AS n_recommended,
       CAST(count(*) FILTER (WHERE a.last_applied >= c.first_recommended_at) AS BIGINT) AS n_converted,
       CAST(count(*) FILTER (WHERE a.last_applied >= c.first_recommended_at) AS DOUBLE) / count(*) AS rate
FROM ledger_compacted c LEFT JOIN application_dates a ON a.job_id = c.job_id AND a.candidate_id = c.candidate_id
GROUP BY c.job_id
