SELECT * FROM split_copies
WHERE is_log
QUALIFY row_number() OVER (
    PARTITION BY machine_id, file_name ORDER BY polled_at DESC, copy_id DESC) = 1
