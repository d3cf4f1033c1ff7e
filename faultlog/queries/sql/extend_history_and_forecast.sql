-- let lines = log_lines
-- let series = extended_series
SELECT owner AS machine_id, cause, n_events - n_new AS n_old, n_new, last_ts AS event_ts,
       predicted_min
FROM models
JOIN (SELECT owner, cause, count(*) FILTER (is_new) AS n_new FROM series GROUP BY ALL)
    USING (owner, cause)
