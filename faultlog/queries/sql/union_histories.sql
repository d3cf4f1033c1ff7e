SELECT 'file' AS source, machine_id, cause, event_ts, downtime_min FROM complete_file_rows
UNION ALL
SELECT 'table', machine_id, cause, event_ts, downtime_min FROM complete_history
