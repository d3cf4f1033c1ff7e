SELECT machine_id, file_name, copy_id, polled_at, len(texts) AS n_lines,
       coalesce(list_sum(list_transform(texts, lambda text: length(text))), 0)::BIGINT AS n_chars
FROM current_logs
WHERE EXISTS (SELECT 1 FROM log_types WHERE contains(file_name, log_type))
