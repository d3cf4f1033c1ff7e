SELECT *, count(*) OVER (PARTITION BY cause) AS n_slots
FROM (
    SELECT DISTINCT machine_id, time_bucket(INTERVAL 10 MINUTE, event_ts) AS slot, cause
    FROM errors
)
