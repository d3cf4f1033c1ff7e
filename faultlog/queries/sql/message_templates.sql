-- let lines = log_lines
SELECT template, count(*) AS n_lines, count(DISTINCT machine_id) AS n_machines,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, min(seq) AS example_seq
FROM parsed_lines
WHERE event_ts IS NOT NULL
GROUP BY template
