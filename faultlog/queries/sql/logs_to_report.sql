-- let lines = log_lines
-- let series = logged_series
SELECT cause, last_ts AS event_ts, predicted_min FROM models WHERE recency = 1
