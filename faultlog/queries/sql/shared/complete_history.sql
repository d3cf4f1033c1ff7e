SELECT * FROM downtime_history WHERE event_ts IS NOT NULL AND isfinite(downtime_min)
