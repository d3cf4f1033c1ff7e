SELECT *,
       epoch(resume_ts - start_ts) / 60 AS downtime_min,
       coalesce(resume_ts, (SELECT ts FROM latest_event)) AS end_ts,
       lead(lead_cause) OVER in_turn AS next_cause,
       epoch(lead(start_ts) OVER in_turn - resume_ts) / 60 AS uptime_min
FROM (
    SELECT machine_id, resume_ts, min(event_ts) AS start_ts,
           first(cause ORDER BY event_ts, seq) AS lead_cause,
           count(*) AS n_errors, list_sort(list(DISTINCT cause)) AS causes
    FROM outages
    GROUP BY machine_id, resume_ts
)
WINDOW in_turn AS (PARTITION BY machine_id ORDER BY start_ts)
