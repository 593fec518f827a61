-- One webhook message per recommendation.
SELECT job_global_id, candidate_id,
       json_object('candidate_ids', candidate_id, 'job_global_id', job_global_id, 'sent_by', sent_by,
                   'name', name, 'cc', cc)::VARCHAR AS payload
FROM recommendations
