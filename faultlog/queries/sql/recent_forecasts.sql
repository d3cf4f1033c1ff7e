-- let series = stored_series
SELECT recency::INT AS position, cause AS error_type, last_ts AS event_ts, predicted_min,
       report_text AS time_estimate
FROM models
WHERE recency <= 5
