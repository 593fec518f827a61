-- Each valid sheet replayed as its own run.
, doc_keys AS (
    SELECT doc_id, job_global_id, max(fetched_at) AS fetched_at,
           row_number() OVER (PARTITION BY job_global_id ORDER BY doc_id) AS turn
    FROM config_rows WHERE job_global_id IN (SELECT job_global_id FROM known)
    GROUP BY doc_id, job_global_id
)
SELECT d.doc_id, e.job_global_id, e.candidate_id, CAST(e.rank_all - 100 * (d.turn - 1) AS BIGINT) AS rec_rank,
       CAST(d.fetched_at AS DATE) AS recommend_at
FROM eligible_ranked e JOIN doc_keys d ON d.job_global_id = e.job_global_id
WHERE e.rank_all > 100 * (d.turn - 1) AND e.rank_all <= 100 * d.turn
