SELECT grouping(s, m, e)::INT AS rolled_up, coalesce(s, '(all)') AS site,
       coalesce(m, '(all)') AS model, coalesce(e, '(all)') AS event_month,
       count(*) AS n_events, count(DISTINCT machine_id) AS n_machines,
       sum(downtime_min) AS total_min, max(downtime_min) AS max_min
FROM (
    SELECT machine_id, downtime_min, coalesce(site, '(unknown)') AS s,
           coalesce(model, '(unknown)') AS m, strftime(event_ts, '%Y-%m') AS e
    FROM complete_history LEFT JOIN machines USING (machine_id)
)
GROUP BY CUBE (s, m, e)
HAVING count(*) > 0
