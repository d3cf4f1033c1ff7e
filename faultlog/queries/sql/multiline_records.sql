-- let lines = log_lines
SELECT min(seq) AS seq, machine_id, file_name, max(event_ts) AS event_ts, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY seq) AS record
FROM (
    SELECT *, count(event_ts) OVER (PARTITION BY machine_id, file_name ORDER BY seq) AS record_no
    FROM parsed_lines
    WHERE NOT regexp_full_match(line, ' *')
)
GROUP BY machine_id, file_name, record_no
