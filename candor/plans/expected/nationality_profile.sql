-- Users per raw nationality.
SELECT nationality, CAST(count(*) AS BIGINT) AS n_users, CAST(count(global_id) AS BIGINT) AS n_with_id,
       coalesce(nationality IN ('Malaysian', ''), false) AS allowed
FROM users GROUP BY nationality
