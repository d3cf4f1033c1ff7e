SELECT copy_id, machine_id, file_name, polled_at,
       string_split(file_name, '.')[-1] = 'log' AS is_log,
       regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS pieces,
       CASE WHEN pieces[-1] = '' THEN array_pop_back(pieces) ELSE pieces END AS texts
FROM log_copies
WHERE content IS NOT NULL
