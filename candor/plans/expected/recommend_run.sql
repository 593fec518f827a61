-- The outbox of run-1: scheduled messages with their payloads.
SELECT 'run-1' AS run_id, recommend_at, job_global_id, candidate_id, rec_rank, send_at,
       json_object('candidate_ids', candidate_id, 'job_global_id', job_global_id, 'sent_by', sent_by,
                   'name', name, 'cc', cc)::VARCHAR AS payload
FROM schedule
