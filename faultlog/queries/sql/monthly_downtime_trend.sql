WITH months AS (
    SELECT cause, date_trunc('month', event_ts)::DATE AS month_start, count(*) AS n_events,
           avg(downtime_min) AS mean_min, median(downtime_min) AS median_min
    FROM complete_history
    GROUP BY ALL
)
SELECT m.*, p.median_min AS prev_median_min,
       CASE WHEN p.median_min > 0 THEN m.median_min / p.median_min END AS median_ratio
FROM months m
LEFT JOIN months p ON p.cause = m.cause AND p.month_start + INTERVAL 1 MONTH = m.month_start
