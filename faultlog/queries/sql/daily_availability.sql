SELECT machine_id, midnight::DATE AS down_date,
       sum(epoch(least(end_ts, midnight + INTERVAL 1 DAY) - greatest(start_ts, midnight))) / 60
           AS down_min,
       (1440 - down_min) / 1440 AS availability
FROM (
    SELECT *, unnest(generate_series(start_ts::DATE::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS midnight
    FROM stoppages
)
GROUP BY machine_id, midnight
HAVING down_min > 0
