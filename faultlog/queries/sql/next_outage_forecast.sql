-- let series = stored_series
SELECT cause, n_train,
       avg(downtime_min) FILTER (event_no > n_events - 5) AS next_x,
       intercept + slope * next_x AS predicted_min,
       CASE WHEN n_train > 2 AND x_varies THEN sqrt(
           sum((downtime_min - intercept - slope * prev_mean) ^ 2) / (n_train - 2)
           * (1 + 1 / n_train + (next_x - mean_x) ^ 2 / sum((prev_mean - mean_x) ^ 2))
       ) END AS std_error
FROM features JOIN models USING (owner, cause, n_events)
WHERE n_train > 0
GROUP BY cause, n_train, intercept, slope, mean_x, x_varies
