WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY machine_id ORDER BY event_ts, seq)
                         + INTERVAL 120 SECOND AS opens_burst
    FROM timely_errors
), bursts AS (
    SELECT *, count(*) FILTER (opens_burst)
                  OVER (PARTITION BY machine_id ORDER BY event_ts, seq) AS burst_no
    FROM marked
)
SELECT machine_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_errors,
       count(DISTINCT cause) AS n_causes, first(cause ORDER BY event_ts, seq) AS first_cause
FROM bursts
GROUP BY machine_id, burst_no
HAVING count(*) >= 10
