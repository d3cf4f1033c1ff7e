SELECT copy_id, machine_id, file_name, prev_copy_id,
       CASE WHEN earlier IS NULL THEN 'first'
            WHEN content = earlier THEN 'unchanged'
            WHEN starts_with(content, earlier) THEN 'grown'
            WHEN starts_with(earlier, content) THEN 'shrunk'
            ELSE 'replaced' END AS change,
       strlen(content) AS size_bytes,
       CASE WHEN change IN ('first', 'replaced') THEN size_bytes
            WHEN change = 'grown' THEN size_bytes - strlen(earlier)
            ELSE 0 END AS new_bytes
FROM (
    SELECT *, lag(copy_id) OVER polls AS prev_copy_id, lag(content) OVER polls AS earlier
    FROM log_copies
    WHERE content IS NOT NULL
    WINDOW polls AS (PARTITION BY machine_id, file_name ORDER BY polled_at, copy_id)
)
