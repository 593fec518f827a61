-- Applicants and ledger IDs per known requested key as sorted lists.
SELECT k.job_global_id,
       coalesce((SELECT list_sort(list(a.candidate_id)) FROM applicant_pairs a
                 WHERE a.job_global_id = k.job_global_id AND a.candidate_id IS NOT NULL), CAST([] AS VARCHAR[])) AS applied,
       coalesce((SELECT list_sort(list(l.candidate_id)) FROM ledger_decoded l
                 WHERE l.job_id = k.job_global_id AND l.candidate_id IS NOT NULL), CAST([] AS VARCHAR[])) AS recommended
FROM (SELECT DISTINCT job_global_id FROM known) k
