-- let lines = log_lines
SELECT machine_id, event_ts AS resume_ts, count(*) AS n_lines, min(seq) AS first_seq,
       NOT bool_or(regexp_matches(line, '(^|[^A-Za-z])[Rr][Ee][Ss][Uu][Mm][Ee]')) AS doubtful
FROM parsed_lines
WHERE is_resume
GROUP BY machine_id, event_ts
