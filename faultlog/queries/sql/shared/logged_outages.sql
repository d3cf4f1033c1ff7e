SELECT e.*, r.event_ts AS resume_ts, epoch(r.event_ts - e.event_ts) / 60 AS downtime_min
FROM (SELECT * FROM parsed_lines WHERE is_error) e
ASOF JOIN (SELECT * FROM parsed_lines WHERE is_resume) r
    ON e.machine_id = r.machine_id AND e.event_ts < r.event_ts
