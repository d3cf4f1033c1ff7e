SELECT DISTINCT seq, machine_id, cause, event_ts, received_at
FROM error_events
WHERE event_ts IS NOT NULL AND cause IS NOT NULL
