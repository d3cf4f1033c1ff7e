SELECT seq, resume_ts, machine_id, cause, event_ts, epoch(resume_ts - event_ts) / 60 AS gap_min,
       row_number() OVER (PARTITION BY seq ORDER BY resume_ts)::INT AS resume_no
FROM errors JOIN resumes USING (machine_id)
WHERE resume_ts > event_ts AND resume_ts < event_ts + INTERVAL 24 HOUR
