-- let lines = log_lines
SELECT seq, machine_id, cause, event_ts,
       coalesce(list(line) OVER (PARTITION BY machine_id ORDER BY event_ts, seq
                                 ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []) AS context
FROM parsed_lines
WHERE event_ts IS NOT NULL
QUALIFY is_error
