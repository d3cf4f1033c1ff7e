WITH delays AS (
    SELECT 'error' AS kind, machine_id, epoch(received_at - event_ts) / 60 AS delay
    FROM (SELECT DISTINCT * FROM error_events WHERE event_ts IS NOT NULL)
    UNION ALL
    SELECT 'resume', machine_id, epoch(received_at - resume_ts) / 60 FROM resumes
), allowances AS (
    SELECT kind, unnest([1, 5, 15, 60, 360, 1440, 10080]) AS allowed_min
    FROM (VALUES ('error'), ('resume')) kinds(kind)
)
SELECT kind, allowed_min, count(delay) AS n_events,
       count(*) FILTER (delay > allowed_min) AS n_late,
       count(DISTINCT machine_id) FILTER (delay > allowed_min) AS n_machines,
       n_late / nullif(n_events, 0) AS late_share
FROM allowances LEFT JOIN delays USING (kind)
GROUP BY kind, allowed_min
