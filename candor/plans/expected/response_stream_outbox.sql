-- Reply candidates as outbox rows.
SELECT response_id, job_global_id, candidate_id, rec_rank FROM recommender_run
