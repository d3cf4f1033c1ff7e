SELECT 0 AS owner, cause, (event_ts, machine_id, file_name, line) AS place, event_ts, downtime_min
FROM logged_outages
