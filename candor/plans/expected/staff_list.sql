-- Distinct staff IDs and whether they are known users.
SELECT user_global_id, CAST(count(*) AS BIGINT) AS n_entries,
       user_global_id IN (SELECT global_id FROM users WHERE global_id IS NOT NULL) AS known_user
FROM staff_emails WHERE user_global_id IS NOT NULL GROUP BY user_global_id
