SELECT 0 AS owner, cause, (event_ts, file_id, row_no) AS place, event_ts, downtime_min
FROM complete_file_rows
