-- let series = machine_file_series
SELECT owner AS machine_id, cause, last_ts AS event_ts, predicted_min, report_text AS downtime
FROM models
WHERE recency = 1
