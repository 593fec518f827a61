-- Global IDs held by several postings.
SELECT j.global_id, CAST(count(*) AS BIGINT) AS n_postings, list_sort(list(j.id)) AS posting_ids,
       CAST((SELECT count(*) FROM job_applications a WHERE a.job_id IN (SELECT id FROM jobs j2 WHERE j2.global_id = j.global_id)) AS BIGINT) AS n_applications
FROM jobs j GROUP BY j.global_id HAVING count(*) >= 2
