-- Staff holding scores or ledger rows.
SELECT * FROM (
  SELECT s.candidate_id AS user_global_id,
         CAST((SELECT count(DISTINCT m.job_global_id) FROM match_scores m WHERE m.candidate_id = s.candidate_id) AS BIGINT) AS n_scored_postings,
         CAST((SELECT count(*) FROM ledger_decoded l WHERE l.candidate_id = s.candidate_id) AS BIGINT) AS n_ledger_rows
  FROM staff_ids s) x
WHERE n_scored_postings > 0 OR n_ledger_rows > 0
