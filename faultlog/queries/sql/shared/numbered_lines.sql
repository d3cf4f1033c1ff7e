SELECT *, row_number() OVER (PARTITION BY copy_id, line ORDER BY place) AS occurrence
FROM (
    SELECT copy_id, machine_id, file_name, polled_at, is_log, len(pieces) - 1 AS n_finished,
           row_number() OVER (
               PARTITION BY machine_id, file_name ORDER BY polled_at DESC, copy_id DESC
           ) = 1 AS is_newest,
           unnest(range(1, len(texts) + 1)) AS place, unnest(texts) AS line
    FROM split_copies
)
