SELECT *,
       mean_y - slope * mean_x AS intercept,
       mean_y + slope * (last_x - mean_x) AS predicted_min,
       strftime(last_ts, '%Y-%m-%d %H:%M:%S') || ' - ' || coalesce(predicted_min::VARCHAR, 'n/a')
           AS report_text,
       row_number() OVER (PARTITION BY owner ORDER BY last_ts DESC, cause) AS recency
FROM (
    SELECT owner, cause, count(*) AS n_events, count(prev_mean) AS n_train,
           avg(prev_mean) AS mean_x,
           avg(downtime_min) FILTER (prev_mean IS NOT NULL) AS mean_y,
           var_pop(prev_mean) > 1e-20 * greatest(1, mean_x ^ 2) AS x_varies,
           CASE WHEN x_varies THEN regr_slope(downtime_min, prev_mean)
                WHEN n_train > 0 THEN 0 END AS slope,
           max(event_ts) FILTER (event_no = features.n_events) AS last_ts,
           max(prev_mean) FILTER (event_no = features.n_events) AS last_x
    FROM features
    GROUP BY owner, cause
)
