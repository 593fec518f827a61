-- Per requested key in the recommender route.
, latest AS (
    SELECT job_global_id, arg_max(response_id, response_id) AS response_id FROM rec_responses GROUP BY job_global_id
)
SELECT c.job_global_id,
       CASE WHEN c.job_global_id NOT IN (SELECT global_id FROM jobs) THEN 'unknown_job'
            WHEN l.response_id IS NULL THEN 'no_reply'
            WHEN s.status = 'failed' THEN 'failed' ELSE 'ok' END AS status,
       CAST(CASE WHEN c.job_global_id IN (SELECT global_id FROM jobs) AND l.response_id IS NOT NULL AND s.status = 'ok'
                 THEN (SELECT count(*) FROM recommender_run r WHERE r.response_id = l.response_id) ELSE 0 END AS BIGINT)
            AS n_recommended,
       CASE WHEN c.job_global_id IN (SELECT global_id FROM jobs) AND l.response_id IS NOT NULL AND s.status = 'failed'
            THEN s.reason END AS error
FROM job_config c
LEFT JOIN latest l ON l.job_global_id = c.job_global_id
LEFT JOIN reply_status s ON s.response_id = l.response_id
