-- let lines = log_lines
WITH stamps AS (
    SELECT machine_id, event_ts,
           lead(event_ts) OVER (PARTITION BY machine_id ORDER BY event_ts) AS next_ts,
           max(event_ts) OVER () AS last_ts
    FROM parsed_lines
    WHERE event_ts IS NOT NULL
)
SELECT machine_id, event_ts AS gap_start, coalesce(next_ts, last_ts) AS gap_end,
       epoch(gap_end - gap_start) / 60 AS gap_min, next_ts IS NULL AS ongoing
FROM stamps
WHERE gap_min > 12 * 60
