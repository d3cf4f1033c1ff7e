SELECT seq, cause, event_ts, resume_ts, epoch(resume_ts - event_ts) / 60 AS downtime_min
FROM errors ASOF LEFT JOIN resumes ON event_ts < resume_ts
