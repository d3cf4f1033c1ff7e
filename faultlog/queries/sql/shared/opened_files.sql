SELECT file_id, machine_id, file_name, content,
       len(string_split(file_name, '.')) >= 3 AND string_split(file_name, '.')[-2] = 'event'
           AS is_event,
       split_part(file_name, '.', 1) AS cause,
       list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                   lambda text: trim(text, ' ') <> '') AS texts,
       list_position(string_split(texts[1], ','), 'Date') AS date_at,
       list_position(string_split(texts[1], ','), 'downtime') AS downtime_at
FROM history_files
