WITH cutoff AS (SELECT max(received_at) - INTERVAL 7 DAY AS ts FROM error_events)
SELECT seq, e.machine_id, cause, event_ts, resume_ts,
       epoch(resume_ts - event_ts) / 60 AS downtime_min
FROM (SELECT * FROM errors WHERE received_at <= (SELECT ts FROM cutoff)) e
ASOF LEFT JOIN (SELECT * FROM resumes WHERE received_at <= (SELECT ts FROM cutoff)) r
    ON e.machine_id = r.machine_id AND event_ts < resume_ts
