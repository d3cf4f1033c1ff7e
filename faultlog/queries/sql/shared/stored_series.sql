SELECT 0 AS owner, cause, (event_ts, seq) AS place, seq, event_ts, downtime_min
FROM complete_history
