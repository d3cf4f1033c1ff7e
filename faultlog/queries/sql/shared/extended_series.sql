SELECT machine_id AS owner, cause, (0, event_ts, file_id, row_no) AS place, event_ts, downtime_min,
       false AS is_new
FROM complete_file_rows
UNION ALL
SELECT machine_id, cause, (1, event_ts, seq, seq), event_ts, downtime_min, true
FROM logged_outages
