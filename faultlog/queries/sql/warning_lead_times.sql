-- let lines = log_lines
WITH coded AS (
    SELECT seq, machine_id, cause, event_ts, is_error
    FROM parsed_lines
    WHERE is_error OR (in_log AND level = 'WARN' AND cause IS NOT NULL)
), announcements AS (
    SELECT e.seq AS error_seq, w.seq AS warning_seq, epoch(e.event_ts - w.event_ts) / 60 AS lead_min
    FROM coded e JOIN coded w USING (machine_id, cause)
    WHERE e.is_error AND NOT w.is_error
      AND w.event_ts < e.event_ts AND e.event_ts <= w.event_ts + INTERVAL 24 HOUR
)
SELECT cause, count(*) FILTER (is_error) AS n_errors, count(*) FILTER (NOT is_error) AS n_warnings,
       count(error_seq) AS n_announced, count(warning_seq) AS n_followed,
       avg(lead_min) AS mean_lead_min
FROM coded
LEFT JOIN (SELECT error_seq, min(lead_min) AS lead_min FROM announcements GROUP BY 1)
    ON seq = error_seq
LEFT JOIN (SELECT DISTINCT warning_seq FROM announcements) ON seq = warning_seq
GROUP BY cause
