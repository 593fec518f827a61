-- Runs of consecutive failed replies of a posting: a failed reply starts one unless the reply before it failed too.
, ordered AS (
    SELECT s.response_id, s.job_global_id, s.status, r.received_at,
           lag(s.status) OVER w AS before, lead(r.received_at) OVER w AS next_at, lead(s.status) OVER w AS after
    FROM reply_status s JOIN rec_responses r ON r.response_id = s.response_id
    WINDOW w AS (PARTITION BY s.job_global_id ORDER BY r.received_at, s.response_id)
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS DISTINCT FROM 'failed' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY job_global_id ORDER BY received_at, response_id) AS stretch
    FROM ordered WHERE status = 'failed'
)
SELECT arg_min(response_id, (received_at, response_id)) AS first_response_id, job_global_id,
       min(received_at) AS first_failed_at, max(received_at) AS last_failed_at, CAST(count(*) AS BIGINT) AS n_failed,
       max(CASE WHEN after = 'ok' THEN next_at END) AS recovered_at
FROM numbered GROUP BY job_global_id, stretch
