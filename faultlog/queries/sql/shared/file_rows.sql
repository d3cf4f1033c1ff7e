SELECT file_id, row_no, machine_id, cause,
       coalesce(string_split(text, ',')[date_at], '') AS date_text,
       string_split(text, ',')[downtime_at] AS downtime_text,
       CASE WHEN regexp_full_match(
                date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d:|-[0-5]\d-)[0-5]\d')
            THEN try_strptime(date_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H-%M-%S'])
       END AS event_ts,
       CASE WHEN regexp_full_match(downtime_text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(downtime_text AS DOUBLE) END AS downtime_min
FROM (
    SELECT file_id, machine_id, cause, date_at, downtime_at,
           unnest(texts[2:]) AS text, unnest(range(1, len(texts))) AS row_no
    FROM opened_files
    WHERE is_event AND date_at > 0 AND downtime_at > 0
)
