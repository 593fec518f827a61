-- One routing row per requested key.
SELECT job_global_id, first_doc_id, first_row_no, sent_by, name, cc FROM job_config
