SELECT lead_cause AS from_cause, next_cause AS to_cause, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY lead_cause) AS probability,
       avg(uptime_min) AS mean_uptime_min
FROM stoppages
WHERE next_cause IS NOT NULL
GROUP BY lead_cause, next_cause
