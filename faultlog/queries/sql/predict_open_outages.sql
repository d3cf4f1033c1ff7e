-- let series = stored_series
SELECT *,
       CASE WHEN predicted_min IS NOT NULL THEN greatest(predicted_min - elapsed_min, 0) END
           AS remaining_min
FROM (
    SELECT seq, machine_id, cause, event_ts,
           epoch((SELECT ts FROM latest_event) - event_ts) / 60 AS elapsed_min, predicted_min
    FROM outages LEFT JOIN models USING (cause)
    WHERE resume_ts IS NULL
)
