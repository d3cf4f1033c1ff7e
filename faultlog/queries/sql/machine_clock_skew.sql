-- let lines = log_lines
SELECT machine_id, count(*) AS n_lines, count(*) FILTER (event_ts > received_at) AS n_ahead,
       greatest(max(epoch(event_ts - received_at)), 0) / 60 AS max_ahead_min
FROM parsed_lines
WHERE event_ts IS NOT NULL
GROUP BY machine_id
