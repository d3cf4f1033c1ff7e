SELECT cause, count(*) AS n_rows,
       date_trunc('second', min(event_ts)) AS first_ts,
       date_trunc('second', max(event_ts)) AS last_ts,
       last(downtime_min ORDER BY event_ts, seq) AS last_downtime_min,
       sum(downtime_min) AS total_min
FROM complete_history
GROUP BY cause
