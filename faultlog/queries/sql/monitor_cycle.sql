-- let lines = collected_lines
-- let series = monitored_series
SELECT cause, n_events, last_ts AS event_ts, predicted_min, recency = 1 AS is_reported FROM models
