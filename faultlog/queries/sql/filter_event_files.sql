SELECT file_id, machine_id, file_name FROM opened_files WHERE is_event
