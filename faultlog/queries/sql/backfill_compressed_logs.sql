-- let lines = numbered_lines
SELECT machine_id, file_name, line, occurrence, cause, event_ts, resume_ts, downtime_min,
       NOT bool_or(is_newest) AS recovered
FROM logged_outages
GROUP BY ALL
