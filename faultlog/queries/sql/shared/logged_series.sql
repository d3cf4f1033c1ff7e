SELECT 0 AS owner, cause, (event_ts, seq) AS place, event_ts, downtime_min FROM logged_outages
