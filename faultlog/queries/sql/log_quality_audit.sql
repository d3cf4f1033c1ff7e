-- let lines = log_lines
WITH compared AS (
    SELECT *, lag(event_ts IGNORE NULLS)
                  OVER (PARTITION BY machine_id, file_name ORDER BY seq) AS previous_ts
    FROM parsed_lines
    JOIN (SELECT seq, count(*) AS n_deliveries FROM log_lines GROUP BY seq) USING (seq)
)
SELECT machine_id, file_name, count(*) AS n_lines, sum(n_deliveries - 1)::BIGINT AS n_repeats,
       count(*) FILTER (line IS NULL) AS n_unreadable,
       count(*) FILTER (regexp_full_match(line, ' *')) AS n_blank,
       count(event_ts) AS n_stamped,
       n_lines - n_unreadable - n_blank - n_stamped AS n_unstamped,
       count(*) FILTER (event_ts < previous_ts) AS n_backwards,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, max(length(line))::INT AS max_length
FROM compared
GROUP BY machine_id, file_name
