-- Known keys short of the quota.
SELECT * FROM (
  SELECT k.job_global_id,
         CAST((SELECT count(*) FROM best_scores b WHERE b.job_global_id = k.job_global_id) AS BIGINT) AS n_scored,
         CAST((SELECT count(*) FROM best_scores b WHERE b.job_global_id = k.job_global_id
               AND b.candidate_id IN (SELECT candidate_id FROM allowed_users)) AS BIGINT) AS n_nationality_ok,
         CAST((SELECT count(*) FROM eligible e WHERE e.job_global_id = k.job_global_id) AS BIGINT) AS n_eligible,
         CAST(100 - (SELECT count(*) FROM eligible e WHERE e.job_global_id = k.job_global_id) AS BIGINT) AS shortfall
  FROM (SELECT DISTINCT job_global_id FROM known) k) s
WHERE n_eligible < 100
