-- let lines = log_lines
SELECT seq, machine_id, file_name, event_ts, cause, level,
       CASE WHEN event_ts IS NULL THEN 'no_stamp' WHEN cause IS NULL THEN 'no_code' ELSE 'ok' END
           AS status
FROM parsed_lines
WHERE in_log AND contains(lower(line), 'error')
