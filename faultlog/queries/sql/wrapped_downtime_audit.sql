SELECT cause, count(*) AS n_outages, count(*) FILTER (downtime_min >= 1440) AS n_wrapped,
       sum(downtime_min) AS true_min, sum(downtime_min % 1440) AS wrapped_min,
       sum(floor(downtime_min / 1440))::BIGINT AS lost_days
FROM outages
WHERE resume_ts IS NOT NULL
GROUP BY cause
