WITH faults AS (
    SELECT machine_id, min(event_ts) FILTER (resume_ts IS NULL) AS down_since,
           count(*) FILTER (resume_ts IS NULL) AS n_open,
           last(cause ORDER BY event_ts, seq) AS last_cause, max(event_ts) AS last_error_ts
    FROM outages
    GROUP BY machine_id
)
SELECT machine_id, if(n_open > 0, 'down', 'up') AS status, down_since,
       coalesce(n_open, 0) AS open_errors, last_cause, last_error_ts, last_resume_ts
FROM faults
FULL JOIN (SELECT machine_id, max(resume_ts) AS last_resume_ts FROM resumes GROUP BY machine_id)
    USING (machine_id)
