-- Ledger rows that cannot serve as an exclusion.
SELECT job_id, recommend_at, candidate_id, n_rows, reason FROM (
  SELECT job_id, recommend_at, raw_candidate_id AS candidate_id, CAST(count(*) AS BIGINT) AS n_rows,
         CASE WHEN NOT coalesce(json_type(safe_id) = 'VARCHAR' AND json_extract_string(safe_id, '$') <> '', false)
                  THEN 'bad_candidate'
              WHEN job_id NOT IN (SELECT global_id FROM jobs) THEN 'unknown_job' END AS reason
  FROM (SELECT job_id, recommend_at, candidate_id AS raw_candidate_id,
               CASE WHEN json_valid(candidate_id) THEN candidate_id ELSE 'null' END AS safe_id
        FROM candidate_recs) l
  GROUP BY job_id, recommend_at, raw_candidate_id, safe_id) q
WHERE reason IS NOT NULL
