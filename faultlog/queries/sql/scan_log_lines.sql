SELECT machine_id, file_name, unnest(range(1, len(texts) + 1)) AS line_no, unnest(texts) AS line
FROM current_logs
