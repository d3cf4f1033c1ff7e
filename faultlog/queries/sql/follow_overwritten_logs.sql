SELECT machine_id, file_name,
       row_number() OVER (
           PARTITION BY machine_id, file_name ORDER BY polled_at, copy_id, place
       ) AS line_no,
       line, occurrence, copy_id, polled_at
FROM (
    SELECT DISTINCT ON (machine_id, file_name, line, occurrence) *
    FROM numbered_lines
    WHERE is_log AND place <= n_finished
    ORDER BY polled_at, copy_id
)
