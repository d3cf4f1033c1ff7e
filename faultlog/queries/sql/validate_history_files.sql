WITH all_rows AS (
    SELECT file_id, count(*) AS n, count(event_ts) AS n_dated, count(downtime_min) AS n_valued
    FROM file_rows
    GROUP BY file_id
), good_rows AS (
    SELECT file_id, count(*) AS n_good, count(*) FILTER (event_ts < before_ts) AS n_back,
           count(DISTINCT event_ts) AS n_times
    FROM (SELECT *, lag(event_ts) OVER (PARTITION BY file_id ORDER BY row_no) AS before_ts
          FROM complete_file_rows)
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN NOT is_event THEN 'not_event'
            WHEN content IS NULL THEN 'unreadable'
            WHEN len(texts) = 0 THEN 'empty'
            WHEN date_at IS NULL OR downtime_at IS NULL THEN 'bad_header'
            WHEN n_good > 5 THEN 'ok'
            ELSE 'too_short' END AS status,
       coalesce(n, 0) AS n_rows,
       coalesce(n - n_dated, 0) AS n_bad_date,
       coalesce(n - n_valued, 0) AS n_bad_downtime,
       coalesce(n_good, 0) AS n_complete,
       coalesce(n_back, 0) AS n_out_of_order,
       coalesce(n_good - n_times, 0) AS n_repeated
FROM opened_files LEFT JOIN all_rows USING (file_id) LEFT JOIN good_rows USING (file_id)
