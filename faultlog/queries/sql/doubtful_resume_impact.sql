-- let lines = log_lines
WITH real_resumes AS (
    SELECT machine_id, event_ts AS real_ts
    FROM parsed_lines
    WHERE is_resume AND regexp_matches(line, '(^|[^A-Za-z])[Rr][Ee][Ss][Uu][Mm][Ee]')
)
SELECT cause, count(*) AS n_outages,
       count(*) FILTER (real_ts IS NULL OR real_ts > resume_ts) AS n_cut_short,
       count(*) FILTER (real_ts IS NULL) AS n_still_open,
       coalesce(sum(epoch(real_ts - resume_ts)), 0) / 60 AS missed_min
FROM logged_outages o
ASOF LEFT JOIN real_resumes r ON o.machine_id = r.machine_id AND event_ts < real_ts
GROUP BY cause
