SELECT machine_id, file_name, unnest(texts) AS line
FROM split_copies
WHERE is_log AND EXISTS (SELECT 1 FROM log_types WHERE contains(file_name, log_type))
