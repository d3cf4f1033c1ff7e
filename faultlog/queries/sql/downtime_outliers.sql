WITH fences AS (
    SELECT cause, count(*) AS n, list(downtime_min ORDER BY downtime_min) AS ascending,
           ascending[ceil(n / 4)::BIGINT] AS q1, ascending[ceil(3 * n / 4)::BIGINT] AS q3,
           q3 + 3 * (q3 - q1) AS fence_min
    FROM complete_history
    GROUP BY cause
)
SELECT seq, machine_id, cause, event_ts, downtime_min, fence_min
FROM complete_history JOIN fences USING (cause)
WHERE n >= 6 AND downtime_min - fence_min > 0.000001
