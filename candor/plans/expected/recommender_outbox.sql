-- Scheduled messages made from each posting's latest reply.
, latest AS (
    SELECT job_global_id, max(response_id) AS response_id FROM rec_responses GROUP BY job_global_id
),
replied AS (
    SELECT r.*, k.first_doc_id, k.first_row_no
    FROM recommender_run r JOIN latest l ON l.response_id = r.response_id JOIN known k ON k.job_global_id = r.job_global_id
)
SELECT 'replies-1' AS run_id, DATE '2024-02-01' AS recommend_at, job_global_id, candidate_id, rec_rank,
       TIMESTAMP '2024-02-01 00:00:00' + to_seconds(CAST(10 * (row_number() OVER (ORDER BY first_doc_id, first_row_no, rec_rank) - 1) AS BIGINT)) AS send_at,
       json_object('candidate_ids', candidate_id, 'job_global_id', job_global_id, 'sent_by', sent_by,
                   'name', name, 'cc', cc)::VARCHAR AS payload
FROM replied
