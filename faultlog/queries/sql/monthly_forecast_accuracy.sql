-- let series = stored_series
SELECT date_trunc('month', event_ts)::DATE AS month_start, count(*) AS n_events,
       avg(abs(predicted_min - downtime_min)) AS mae,
       avg(abs(prev_mean - downtime_min)) AS baseline_mae,
       avg(predicted_min - downtime_min) AS bias_min,
       count(*) FILTER (predicted_min < -0.000001) AS n_negative
FROM backtest
GROUP BY month_start
