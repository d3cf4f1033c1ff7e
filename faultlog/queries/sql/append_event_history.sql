WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY run, machine_id, cause, event_ts)::INT AS occurrence
    FROM (
        SELECT 0 AS run, machine_id, cause, event_ts, downtime_min FROM downtime_history
        UNION ALL
        SELECT 1, machine_id, cause, event_ts, downtime_min
        FROM week_old_outages WHERE resume_ts IS NOT NULL
        UNION ALL
        SELECT 2, machine_id, cause, event_ts, downtime_min FROM outages WHERE resume_ts IS NOT NULL
    )
)
SELECT machine_id, cause, event_ts, occurrence, downtime_min, run
FROM candidates
QUALIFY run > 0 AND run = min(run) OVER (PARTITION BY machine_id, cause, event_ts, occurrence)
