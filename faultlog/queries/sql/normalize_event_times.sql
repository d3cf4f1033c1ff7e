SELECT file_id, row_no, date_text, event_ts FROM file_rows
