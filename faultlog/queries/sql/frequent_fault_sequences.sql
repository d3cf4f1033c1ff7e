WITH RECURSIVE steps AS (
    SELECT machine_id, resume_ts, cause,
           row_number() OVER (
               PARTITION BY machine_id, resume_ts ORDER BY min((event_ts, seq))
           ) AS place
    FROM outages
    WHERE resume_ts IS NOT NULL
    GROUP BY machine_id, resume_ts, cause
), held AS (
    SELECT machine_id, resume_ts, place, [cause] AS causes,
           count(*) OVER (PARTITION BY cause) AS n_stoppages, NULL::BIGINT AS n_started
    FROM steps
    UNION ALL
    SELECT h.machine_id, h.resume_ts, s.place, list_append(h.causes, s.cause),
           count(*) OVER (PARTITION BY h.causes, s.cause) AS n_longer, h.n_stoppages
    FROM held h JOIN steps s USING (machine_id, resume_ts)
    WHERE s.place > h.place
    QUALIFY n_longer >= 5 AND 10000 * n_longer >= (SELECT count(*) FROM steps WHERE place = 1)
)
SELECT DISTINCT causes, n_stoppages, n_stoppages / n_started AS confidence
FROM held
WHERE n_started IS NOT NULL
