-- How far replies disregarded exclusions or repeated candidates.
SELECT s.response_id, s.job_global_id,
       CAST(count(c.candidate_id) AS BIGINT) AS n_returned,
       CAST(count(*) FILTER (WHERE c.excluded) AS BIGINT) AS n_excluded,
       CAST(count(*) FILTER (WHERE NOT c.excluded AND c.occurrence > 1) AS BIGINT) AS n_repeated,
       CAST(count(c.candidate_id) - count(*) FILTER (WHERE c.excluded)
            - count(*) FILTER (WHERE NOT c.excluded AND c.occurrence > 1) AS BIGINT) AS n_kept
FROM reply_status s
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY response_id, candidate_id ORDER BY pos) AS occurrence
           FROM usable_candidates) c ON c.response_id = s.response_id
WHERE s.status = 'ok' AND s.job_global_id IN (SELECT job_global_id FROM known)
GROUP BY s.response_id, s.job_global_id
