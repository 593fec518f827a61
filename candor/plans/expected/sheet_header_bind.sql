-- Required cells bound by header position in valid sheets.
SELECT doc_id, row_no, global_id, sent_by, name, additional_cc FROM bound_rows
