-- Rejected sheets and keyless rows of accepted sheets.
SELECT doc_id, CAST(NULL AS BIGINT) AS row_no, reason, missing FROM doc_status WHERE reason IS NOT NULL
UNION ALL
SELECT doc_id, row_no, 'no_key', CAST(NULL AS VARCHAR) FROM bound_rows WHERE NOT has_key
