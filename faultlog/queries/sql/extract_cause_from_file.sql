SELECT file_id, machine_id, file_name, cause FROM opened_files WHERE is_event
