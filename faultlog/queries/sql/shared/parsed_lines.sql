SELECT * EXCLUDE (part),
       try_strptime(format('20{}-{}-{} {}', part.yy, part.mm, part.dd, part.clock),
                    '%Y-%m-%d %H:%M:%S') AS event_ts,
       CASE WHEN event_ts IS NOT NULL THEN part.rest END AS message,
       string_split(message, ' ')[1] AS level,
       regexp_replace(message, '[0-9]+', '#', 'g') AS template,
       nullif(regexp_extract(line, '\(([A-Za-z0-9_]+)\)', 1), '') AS cause,
       string_split(file_name, '.')[-1] = 'log' AS in_log,
       in_log AND contains(lower(line), 'error') AND event_ts IS NOT NULL AND cause IS NOT NULL
           AS is_error,
       contains(file_name, 'treatment') AND contains(lower(line), 'resume')
           AND event_ts IS NOT NULL AS is_resume
FROM (
    SELECT DISTINCT *,
           regexp_extract(
               line,
               '(?s)^(\d\d?)-(\d\d?)-(\d\d) ((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)(?: |$)(.*)',
               ['mm', 'dd', 'yy', 'clock', 'rest']) AS part
    FROM lines
)
