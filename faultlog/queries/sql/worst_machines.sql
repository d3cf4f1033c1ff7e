WITH totals AS (
    SELECT machine_id, count(*) AS n_events, sum(downtime_min) AS total_min,
           sum(typical_min) AS expected_min
    FROM (SELECT *, avg(downtime_min) OVER (PARTITION BY cause) AS typical_min
          FROM complete_history)
    GROUP BY machine_id
)
SELECT model,
       row_number() OVER (PARTITION BY model
                          ORDER BY round(total_min - expected_min, 3) DESC, machine_id)::INT
           AS position,
       machine_id, n_events, total_min, expected_min
FROM totals JOIN machines USING (machine_id)
WHERE model IS NOT NULL
QUALIFY position <= 10
