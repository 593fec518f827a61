-- Data rows of every sheet that has a grid, with its header.
SELECT doc_id, row_no, header, json_extract_string(row_json, '$[*]') AS cells FROM grid_rows
