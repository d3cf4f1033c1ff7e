SELECT cause, row_number() OVER ranking AS position, n_events, n_machines, total_min, mean_min,
       total_min / nullif(sum(total_min) OVER (), 0) AS share,
       sum(total_min) OVER ranking / nullif(sum(total_min) OVER (), 0) AS cumulative_share
FROM (
    SELECT cause, count(*) AS n_events, count(DISTINCT machine_id) AS n_machines,
           sum(downtime_min) AS total_min, avg(downtime_min) AS mean_min
    FROM complete_history
    GROUP BY cause
)
WINDOW ranking AS (ORDER BY round(total_min, 3) DESC, cause)
