-- Scored candidates first, then those of the latest reply, 100 in all.
, latest AS (
    SELECT job_global_id, max(response_id) AS response_id FROM rec_responses GROUP BY job_global_id
),
replied AS (
    SELECT r.*, k.first_doc_id, k.first_row_no
    FROM recommender_run r JOIN latest l ON l.response_id = r.response_id JOIN known k ON k.job_global_id = r.job_global_id
)
, both_lists AS (
    SELECT job_global_id, candidate_id, 0 AS turn, rec_rank FROM recommendations
    UNION ALL
    SELECT job_global_id, candidate_id, 1, rec_rank FROM replied p
    WHERE NOT EXISTS (SELECT 1 FROM recommendations r WHERE r.job_global_id = p.job_global_id AND r.candidate_id = p.candidate_id)
)
SELECT job_global_id, candidate_id,
       CAST(row_number() OVER (PARTITION BY job_global_id ORDER BY turn, rec_rank) AS BIGINT) AS rec_rank,
       CASE turn WHEN 0 THEN 'scores' ELSE 'reply' END AS source
FROM both_lists
QUALIFY row_number() OVER (PARTITION BY job_global_id ORDER BY turn, rec_rank) <= 100
