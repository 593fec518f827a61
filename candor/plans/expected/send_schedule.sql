-- Send times ten seconds apart in sheet order, then rank.
SELECT job_global_id, candidate_id, rec_rank, seq, send_at FROM schedule
