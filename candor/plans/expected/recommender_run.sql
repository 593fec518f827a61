-- Cleaned, ranked and routed reply candidates.
SELECT response_id, doc_id, job_global_id, candidate_id, rec_rank, sent_by, name, cc FROM recommender_run
