WITH listed AS (
    SELECT DISTINCT machine_id, file_name, polled_at, size_bytes
    FROM remote_files
    WHERE string_split(file_name, '.')[-1] = 'log'
      AND EXISTS (SELECT 1 FROM log_types WHERE contains(file_name, log_type))
), judged AS (
    SELECT machine_id, file_name, polled_at, count(copy_id) AS n_attempts,
           arg_max(strlen(content), copy_id) FILTER (content IS NOT NULL) AS copied_bytes,
           CASE WHEN n_attempts = 0 THEN 'missing'
                WHEN copied_bytes IS NULL THEN 'failed'
                WHEN size_bytes IS NULL THEN 'unverified'
                WHEN copied_bytes < size_bytes THEN 'short'
                ELSE 'ok' END AS status
    FROM listed LEFT JOIN log_copies USING (machine_id, file_name, polled_at)
    GROUP BY machine_id, file_name, polled_at, size_bytes
)
SELECT *, max(polled_at) FILTER (status = 'ok')
              OVER (PARTITION BY machine_id, file_name ORDER BY polled_at) AS last_ok_at
FROM judged
