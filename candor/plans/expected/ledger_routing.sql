-- For each ledger row, the newest valid sheet that asked for the posting by then, and the posting's last row in it.
, sent AS (
    SELECT row_number() OVER () AS row_id, job_id, recommend_at, candidate_id FROM ledger_decoded
),
asked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, job_global_id ORDER BY row_no DESC) AS from_last FROM config_rows
),
candidates AS (
    SELECT s.row_id, a.doc_id, a.sent_by, a.name, a.cc,
           row_number() OVER (PARTITION BY s.row_id ORDER BY a.fetched_at DESC, a.doc_id DESC) AS from_newest
    FROM sent s JOIN asked a ON a.job_global_id = s.job_id AND CAST(a.fetched_at AS DATE) <= s.recommend_at
    WHERE a.from_last = 1
)
SELECT s.job_id AS job_global_id, s.recommend_at, s.candidate_id, c.doc_id, c.sent_by, c.name, c.cc
FROM sent s LEFT JOIN candidates c ON c.row_id = s.row_id AND c.from_newest = 1
