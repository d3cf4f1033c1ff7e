SELECT machine_id, site, model, count(start_ts) AS n_stoppages,
       avg(downtime_min) AS mttr_min, avg(uptime_min) AS mtbf_min
FROM machines FULL JOIN stoppages USING (machine_id)
GROUP BY ALL
