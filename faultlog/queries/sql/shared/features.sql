-- A series is the rows of one owner (a machine, or 0 for the fleet) and cause, ordered by place.
SELECT *,
       row_number() OVER along AS event_no,
       count(*) OVER (PARTITION BY owner, cause) AS n_events,
       lag(downtime_min) OVER along AS prev_downtime,
       CASE WHEN row_number() OVER along > 5
            THEN avg(downtime_min) OVER (along ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
       END AS prev_mean
FROM series
WINDOW along AS (PARTITION BY owner, cause ORDER BY place)
