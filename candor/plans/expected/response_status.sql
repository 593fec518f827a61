-- Every reply as usable or failed.
SELECT response_id, job_global_id, status, n_candidates, reason FROM reply_status
