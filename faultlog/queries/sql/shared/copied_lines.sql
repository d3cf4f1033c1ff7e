SELECT machine_id, file_name, unnest(texts) AS line FROM split_copies
