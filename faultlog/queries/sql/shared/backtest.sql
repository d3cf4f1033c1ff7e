SELECT seq, cause, event_ts, downtime_min, prev_mean, n_train,
       mean_y + if(var_x > 1e-20 * greatest(1, mean_x ^ 2), slope, 0) * (prev_mean - mean_x)
           AS predicted_min
FROM (
    SELECT *, count(*) OVER earlier AS n_train, avg(prev_mean) OVER earlier AS mean_x,
           avg(downtime_min) OVER earlier AS mean_y, var_pop(prev_mean) OVER earlier AS var_x,
           regr_slope(downtime_min, prev_mean) OVER earlier AS slope
    FROM features
    WHERE event_no > 5
    WINDOW earlier AS (
        PARTITION BY cause ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE n_train > 0
