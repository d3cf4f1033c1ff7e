SELECT DISTINCT machine_id, file_name
FROM remote_files
WHERE string_split(file_name, '.')[-1] = 'log'
