SELECT *, epoch(resume_ts - event_ts) % 86400 / 60 AS wrapped_min
FROM outages
WHERE resume_ts IS NOT NULL
