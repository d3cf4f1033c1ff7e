-- let lines = log_lines
WITH typed AS (
    SELECT file_name, first(subsystem ORDER BY length(log_type) DESC, log_type) AS subsystem
    FROM (SELECT DISTINCT file_name FROM log_lines) JOIN log_types ON contains(file_name, log_type)
    GROUP BY file_name
)
SELECT coalesce(subsystem, 'other') AS subsystem, event_ts::DATE AS log_date, count(*) AS n_lines,
       count(*) FILTER (is_error) AS n_errors,
       count(DISTINCT machine_id) FILTER (is_error) AS n_machines,
       n_errors / n_lines AS error_rate
FROM parsed_lines LEFT JOIN typed USING (file_name)
WHERE in_log AND event_ts IS NOT NULL
GROUP BY 1, 2
