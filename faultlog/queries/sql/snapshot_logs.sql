WITH wishes AS (
    SELECT * FROM (SELECT machine_id, unnest(desired_types) AS wish FROM machines)
    WHERE wish IS NOT NULL
)
SELECT strftime(polled_at, '%Y-%b-%d') AS snapshot, machine_id, file_name, copy_id,
       len(texts) AS n_lines
FROM split_copies c
WHERE is_log AND (
    machine_id NOT IN (SELECT machine_id FROM wishes)
    OR EXISTS (SELECT 1 FROM wishes w
               WHERE w.machine_id = c.machine_id AND contains(file_name, wish)))
QUALIFY row_number() OVER (
    PARTITION BY polled_at::DATE, machine_id, file_name ORDER BY polled_at DESC, copy_id DESC) = 1
