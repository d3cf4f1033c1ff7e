SELECT DISTINCT seq, machine_id, file_name, line, received_at
FROM log_lines
WHERE contains(lower(line), 'error')
