SELECT seq, e.machine_id, cause, event_ts, resume_ts,
       epoch(resume_ts - event_ts) / 60 AS downtime_min
FROM errors e
ASOF LEFT JOIN resumes r ON e.machine_id = r.machine_id AND event_ts < resume_ts
