WITH daily AS (
    SELECT cause, event_ts::DATE AS event_date, count(DISTINCT machine_id) AS n_machines
    FROM errors
    GROUP BY ALL
), compared AS (
    SELECT *,
           CASE WHEN event_date - 14 >= (SELECT min(event_date) FROM daily) THEN (
               SELECT coalesce(sum(e.n_machines), 0) / 14
               FROM daily e
               WHERE e.cause = d.cause AND d.event_date - e.event_date BETWEEN 1 AND 14
           ) END AS baseline
    FROM daily d
)
SELECT *, coalesce(n_machines >= 3 AND n_machines > 3 * baseline, false) AS is_spike FROM compared
