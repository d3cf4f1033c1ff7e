SELECT DISTINCT machine_id, file_name FROM remote_files WHERE contains(file_name, 'treatment')
