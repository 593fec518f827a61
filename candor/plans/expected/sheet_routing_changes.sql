-- Keys whose sheet rows disagree on routing fields.
SELECT g.job_global_id, g.n_rows, g.n_variants, c.sent_by, c.name, c.cc
FROM (SELECT job_global_id, CAST(count(*) AS BIGINT) AS n_rows,
             CAST(count(DISTINCT (sent_by, name, cc)) AS BIGINT) AS n_variants
      FROM config_rows GROUP BY job_global_id) g
JOIN job_config c ON c.job_global_id = g.job_global_id
WHERE g.n_rows >= 2 AND g.n_variants > 1
