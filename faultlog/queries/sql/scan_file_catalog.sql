SELECT DISTINCT machine_id, file_name, log_dir || '/' || file_name AS path, size_bytes, modified_at,
       string_split(file_name, '.')[-1] = 'log' AS is_log,
       is_log AND EXISTS (SELECT 1 FROM log_types WHERE contains(file_name, log_type))
           AS is_collected,
       contains(file_name, 'treatment') AS is_treatment,
       len(string_split(file_name, '.')) >= 3 AND string_split(file_name, '.')[-2] = 'event'
           AS is_event,
       CASE WHEN is_event THEN split_part(file_name, '.', 1) END AS cause
FROM (SELECT * FROM remote_files QUALIFY polled_at = max(polled_at) OVER (PARTITION BY machine_id))
LEFT JOIN machines USING (machine_id)
