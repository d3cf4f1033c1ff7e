-- let series = stored_series
WITH usable AS (
    SELECT cause, window_size, downtime_min AS y,
           avg(downtime_min) OVER (PARTITION BY cause, window_size ORDER BY event_no
                                   ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING) AS x,
           event_no - 20 <= 4 * (n_events - 20) // 5 AS trains
    FROM (SELECT *, unnest([3, 5, 10, 20]) AS window_size FROM features)
    QUALIFY event_no > 20
), fits AS (
    SELECT cause, window_size, count(*) AS n_train,
           if(var_pop(x) > 1e-20 * greatest(1, avg(x) ^ 2), regr_slope(y, x), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM usable
    WHERE trains
    GROUP BY cause, window_size
), scores AS (
    SELECT cause, window_size, n_train, count(*) AS n_test,
           avg(abs(intercept + slope * x - y)) AS mae,
           min(mae) OVER (PARTITION BY cause) AS least_mae
    FROM usable JOIN fits USING (cause, window_size)
    WHERE NOT trains
    GROUP BY cause, window_size, n_train
)
SELECT * EXCLUDE (least_mae),
       window_size = min(window_size) FILTER (mae - least_mae <= 0.000001) OVER (PARTITION BY cause)
           AS is_best
FROM scores
