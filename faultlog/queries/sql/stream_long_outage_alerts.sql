WITH timed AS (
    SELECT *, min(event_ts) OVER (PARTITION BY machine_id, resume_ts) AS start_ts,
           coalesce(resume_ts, greatest((SELECT max(event_ts) FROM timely_errors),
                                        (SELECT max(resume_ts) FROM timely_resumes))) AS end_ts
    FROM timely_outages
)
SELECT machine_id, start_ts, first(cause ORDER BY event_ts, seq) AS cause,
       start_ts + INTERVAL 60 MINUTE AS alert_ts,
       count(*) FILTER (event_ts <= start_ts + INTERVAL 60 MINUTE) AS n_errors
FROM timed
WHERE end_ts > start_ts + INTERVAL 60 MINUTE
GROUP BY machine_id, start_ts
