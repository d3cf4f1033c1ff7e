-- let lines = copied_lines
SELECT machine_id, file_name, line, 'error' AS kind, event_ts, cause
FROM parsed_lines WHERE is_error
UNION ALL
SELECT machine_id, file_name, line, 'resume', event_ts, NULL
FROM parsed_lines WHERE is_resume
