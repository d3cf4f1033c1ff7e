-- let series = stored_series
WITH usable AS (
    SELECT cause, event_no, prev_mean AS x, downtime_min AS y,
           event_no - 5 <= 4 * (n_events - 5) // 5 AS trains
    FROM features
    WHERE event_no > 5
), fits AS (
    SELECT cause, count(*) AS n_train,
           if(var_pop(x) > 1e-20 * greatest(1, avg(x) ^ 2), regr_slope(y, x), 0) AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM usable
    WHERE trains
    GROUP BY cause
)
SELECT cause, n_train, count(*) AS n_test, avg(abs(intercept + slope * x - y)) AS mae,
       sqrt(avg((intercept + slope * x - y) ^ 2)) AS rmse, avg(abs(x - y)) AS baseline_mae,
       arg_max(intercept + slope * x, event_no) AS predicted_min
FROM usable JOIN fits USING (cause)
WHERE NOT trains
GROUP BY cause, n_train
