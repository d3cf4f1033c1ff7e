SELECT * FROM file_rows WHERE event_ts IS NOT NULL AND downtime_min IS NOT NULL
