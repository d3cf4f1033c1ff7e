SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start, cause,
       count(*) AS n_errors, count(DISTINCT machine_id) AS n_machines
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely_errors)
GROUP BY ALL
