SELECT file_id, row_no, machine_id, cause, event_ts, downtime_min FROM file_rows
