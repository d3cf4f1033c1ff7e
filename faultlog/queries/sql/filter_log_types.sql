SELECT DISTINCT machine_id, file_name
FROM remote_files
WHERE EXISTS (SELECT 1 FROM log_types WHERE contains(file_name, log_type))
