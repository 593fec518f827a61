-- Definitions shared by the expected-result queries, written for DuckDB over the input tables as views
-- (jobs, users, job_applications, candidate_recs, staff_emails, match_scores, sheet_docs,
-- rec_responses). Each query file continues this WITH list and ends with its own SELECT.
WITH
doc_grid AS (
    SELECT doc_id, fetched_at,
           CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.values') = 'ARRAY'
                     AND json_array_length(doc, '$.values') > 0
                     AND json_type(doc, '$.values[0]') = 'ARRAY'
                THEN json_extract(doc, '$.values') END AS grid
    FROM (SELECT doc_id, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc
          FROM sheet_docs) d
),
doc_check AS (
    SELECT doc_id, fetched_at, grid, header,
           list_position(header, 'global_id') AS p_key,
           list_position(header, 'sent_by') AS p_sent_by,
           list_position(header, 'name') AS p_name,
           list_position(header, 'additional_cc') AS p_cc
    FROM (SELECT *, CASE WHEN grid IS NOT NULL THEN json_extract_string(grid, '$[0][*]') END AS header
          FROM doc_grid) g
),
doc_status AS (
    SELECT *,
           CASE WHEN grid IS NULL THEN 'no_grid'
                WHEN p_key IS NULL OR p_sent_by IS NULL OR p_name IS NULL OR p_cc IS NULL THEN 'missing_header'
           END AS reason,
           CASE WHEN grid IS NOT NULL THEN
                CASE WHEN p_key IS NULL THEN 'global_id' WHEN p_sent_by IS NULL THEN 'sent_by'
                     WHEN p_name IS NULL THEN 'name' WHEN p_cc IS NULL THEN 'additional_cc' END
           END AS missing
    FROM doc_check
),
grid_rows AS (
    SELECT doc_id, fetched_at, reason, header, p_key, p_sent_by, p_name, p_cc, CAST(row_no AS BIGINT) AS row_no,
           json_extract(grid, '$[' || row_no || ']') AS row_json
    FROM (SELECT *, unnest(range(1, json_array_length(grid)::BIGINT)) AS row_no
          FROM doc_status WHERE grid IS NOT NULL) r
),
bound_rows AS (
    SELECT doc_id, row_no, fetched_at,
           json_extract_string(row_json, '$[' || (p_key - 1) || ']') AS global_id,
           json_extract_string(row_json, '$[' || (p_sent_by - 1) || ']') AS sent_by,
           json_extract_string(row_json, '$[' || (p_name - 1) || ']') AS name,
           json_extract_string(row_json, '$[' || (p_cc - 1) || ']') AS additional_cc,
           coalesce(json_array_length(row_json), 0) >= p_key AS has_key
    FROM grid_rows WHERE reason IS NULL
),
config_rows AS (
    SELECT doc_id, row_no, fetched_at, global_id AS job_global_id,
           coalesce(sent_by, '') AS sent_by, coalesce(name, '') AS name, coalesce(additional_cc, '') AS cc
    FROM bound_rows WHERE has_key
),
job_config AS (
    SELECT job_global_id, first_doc_id, first_row_no, sent_by, name, cc
    FROM (SELECT *,
                 first_value(doc_id) OVER (PARTITION BY job_global_id ORDER BY doc_id, row_no) AS first_doc_id,
                 first_value(row_no) OVER (PARTITION BY job_global_id ORDER BY doc_id, row_no) AS first_row_no,
                 row_number() OVER (PARTITION BY job_global_id ORDER BY doc_id DESC, row_no DESC) AS rn
          FROM config_rows) c
    WHERE rn = 1
),
known AS (
    SELECT * FROM job_config WHERE job_global_id IN (SELECT global_id FROM jobs)
),
ledger_decoded AS (
    SELECT job_id, recommend_at, raw_candidate_id,
           CASE WHEN json_type(safe_id) = 'VARCHAR' THEN json_extract_string(safe_id, '$')
                WHEN json_type(safe_id) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                    THEN trim(raw_candidate_id, ' ' || chr(9) || chr(10) || chr(13))
           END AS candidate_id
    FROM (SELECT job_id, recommend_at, candidate_id AS raw_candidate_id,
                 CASE WHEN json_valid(candidate_id) THEN candidate_id ELSE 'null' END AS safe_id
          FROM candidate_recs) l
),
applicant_pairs AS (
    SELECT j.global_id AS job_global_id, u.global_id AS candidate_id, a.created_at
    FROM job_applications a JOIN jobs j ON j.id = a.job_id JOIN users u ON u.id = a.user_id
),
staff_ids AS (
    SELECT DISTINCT user_global_id AS candidate_id FROM staff_emails WHERE user_global_id IS NOT NULL
),
history_pairs AS (
    SELECT DISTINCT job_global_id, candidate_id
    FROM (SELECT job_global_id, candidate_id FROM applicant_pairs
          UNION ALL SELECT job_id, candidate_id FROM ledger_decoded) h
    WHERE candidate_id IS NOT NULL
),
excluded_pairs AS (
    SELECT DISTINCT job_global_id, candidate_id
    FROM (SELECT job_global_id, candidate_id FROM history_pairs
          UNION ALL SELECT k.job_global_id, s.candidate_id FROM known k CROSS JOIN staff_ids s) e
    WHERE job_global_id IN (SELECT job_global_id FROM known)
),
allowed_users AS (
    SELECT DISTINCT global_id AS candidate_id FROM users
    WHERE nationality IN ('Malaysian', '') AND global_id IS NOT NULL
),
best_scores AS (
    SELECT job_global_id, candidate_id, max(score) AS score
    FROM match_scores WHERE version = 'v1.2' AND score IS NOT NULL
    GROUP BY job_global_id, candidate_id
),
eligible AS (
    SELECT b.job_global_id, b.candidate_id, b.score
    FROM best_scores b
    WHERE b.job_global_id IN (SELECT job_global_id FROM known)
      AND b.candidate_id IN (SELECT candidate_id FROM allowed_users)
      AND NOT EXISTS (SELECT 1 FROM excluded_pairs e
                      WHERE e.job_global_id = b.job_global_id AND e.candidate_id = b.candidate_id)
),
eligible_ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY job_global_id ORDER BY score DESC, candidate_id) AS BIGINT)
              AS rank_all
    FROM eligible
),
recommendations AS (
    SELECT r.job_global_id, r.candidate_id, r.rank_all AS rec_rank, r.score, k.sent_by, k.name, k.cc,
           DATE '2024-02-01' AS recommend_at
    FROM eligible_ranked r JOIN known k ON k.job_global_id = r.job_global_id
    WHERE r.rank_all <= 100
),
schedule AS (
    SELECT r.*, CAST(o.offset_n + r.rec_rank AS BIGINT) AS seq,
           TIMESTAMP '2024-02-01 00:00:00' + to_seconds(CAST(10 * (o.offset_n + r.rec_rank - 1) AS BIGINT)) AS send_at
    FROM recommendations r
    JOIN (SELECT job_global_id,
                 coalesce(sum(n) OVER (ORDER BY first_doc_id, first_row_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_n
          FROM (SELECT k.job_global_id, k.first_doc_id, k.first_row_no, count(*) AS n
                FROM recommendations r JOIN known k ON k.job_global_id = r.job_global_id
                GROUP BY k.job_global_id, k.first_doc_id, k.first_row_no) c) o
      ON o.job_global_id = r.job_global_id
),
reply_check AS (
    SELECT response_id, doc_id, job_global_id, http_status, body,
           CASE WHEN http_status <> 200 THEN 'http'
                WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
                WHEN json_type(body, '$.recommended_users') IS NOT NULL
                     AND json_type(body, '$.recommended_users') <> 'ARRAY' THEN 'bad_list'
                WHEN json_type(body, '$.recommended_users') = 'ARRAY'
                     AND list_bool_or(list_transform(json_extract(body, '$.recommended_users[*]'),
                                                     lambda e: json_type(e) <> 'OBJECT')) THEN 'bad_entry'
           END AS reason
    FROM (SELECT response_id, doc_id, job_global_id, http_status,
                 CASE WHEN json_valid(body) THEN body ELSE 'null' END AS body
          FROM rec_responses) r
),
reply_entries AS (
    SELECT response_id, doc_id, job_global_id, reason, CAST(p + 1 AS BIGINT) AS pos,
           json_extract(body, '$.recommended_users[' || p || ']') AS entry
    FROM (SELECT *, unnest(range(0, json_array_length(body, '$.recommended_users')::BIGINT)) AS p
          FROM reply_check
          WHERE http_status = 200 AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.recommended_users') = 'ARRAY') x
),
reply_ids AS (
    SELECT response_id, doc_id, job_global_id, reason, pos,
           CASE WHEN json_type(entry, '$.global_id') = 'VARCHAR'
                     AND json_extract_string(entry, '$.global_id') <> '' THEN json_extract_string(entry, '$.global_id')
                WHEN json_type(entry, '$.global_id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                     AND CAST(json_extract_string(entry, '$.global_id') AS HUGEINT) <> 0
                     THEN json_extract_string(entry, '$.global_id')
           END AS candidate_id
    FROM reply_entries
),
response_candidates AS (
    SELECT response_id, doc_id, job_global_id, pos, candidate_id
    FROM reply_ids WHERE reason IS NULL AND candidate_id IS NOT NULL
),
reply_status AS (
    SELECT c.response_id, c.job_global_id,
           CASE WHEN c.reason IS NULL THEN 'ok' ELSE 'failed' END AS status,
           CAST(CASE WHEN c.reason IS NULL THEN coalesce(n.n, 0) ELSE 0 END AS BIGINT) AS n_candidates,
           c.reason
    FROM reply_check c
    LEFT JOIN (SELECT response_id, count(*) AS n FROM response_candidates GROUP BY response_id) n
      ON n.response_id = c.response_id
),
usable_candidates AS (
    SELECT c.*, EXISTS (SELECT 1 FROM excluded_pairs e
                        WHERE e.job_global_id = c.job_global_id AND e.candidate_id = c.candidate_id) AS excluded
    FROM response_candidates c
    WHERE c.job_global_id IN (SELECT job_global_id FROM known)
),
recommender_run AS (
    SELECT f.response_id, f.doc_id, f.job_global_id, f.candidate_id,
           CAST(row_number() OVER (PARTITION BY f.response_id ORDER BY f.pos) AS BIGINT) AS rec_rank,
           k.sent_by, k.name, k.cc
    FROM (SELECT response_id, doc_id, job_global_id, candidate_id, min(pos) AS pos
          FROM usable_candidates WHERE NOT excluded
          GROUP BY response_id, doc_id, job_global_id, candidate_id) f
    JOIN known k ON k.job_global_id = f.job_global_id
),
ledger_compacted AS (
    SELECT job_id, candidate_id, min(recommend_at) AS first_recommended_at,
           max(recommend_at) AS last_recommended_at, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(DISTINCT recommend_at) AS BIGINT) AS n_dates
    FROM ledger_decoded WHERE candidate_id IS NOT NULL
    GROUP BY job_id, candidate_id
),
application_dates AS (
    SELECT job_global_id AS job_id, candidate_id, min(CAST(created_at AS DATE)) AS first_applied,
           max(CAST(created_at AS DATE)) AS last_applied
    FROM applicant_pairs WHERE candidate_id IS NOT NULL
    GROUP BY job_global_id, candidate_id
)
