WITH lengths AS (
    SELECT lead_cause AS cause, epoch(end_ts - start_ts) / 60 AS length_min,
           count(*) AS n, count(resume_ts) AS n_ended
    FROM stoppages
    GROUP BY ALL
), risks AS (
    SELECT *, sum(n) OVER (PARTITION BY cause ORDER BY length_min DESC) AS at_risk FROM lengths
)
SELECT cause, after_min, coalesce(sum(n) FILTER (length_min >= after_min), 0)::BIGINT AS n_at_risk,
       coalesce(product(1 - n_ended / at_risk) FILTER (length_min <= after_min), 1) AS still_down
FROM (SELECT *, unnest([5, 15, 30, 60, 240, 1440]) AS after_min FROM risks)
GROUP BY cause, after_min
