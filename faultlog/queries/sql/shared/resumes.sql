SELECT machine_id, resume_ts, min(received_at) AS received_at
FROM resume_events
WHERE resume_ts IS NOT NULL
GROUP BY ALL
