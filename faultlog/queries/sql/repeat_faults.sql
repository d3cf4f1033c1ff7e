SELECT lead_cause AS cause, count(*) AS n_closed, count(*) FILTER (relapsed) AS n_relapsed,
       n_relapsed / n_closed AS relapse_rate,
       count(DISTINCT machine_id) FILTER (relapsed) AS n_machines
FROM (SELECT *, next_cause = lead_cause AND uptime_min <= 30 AS relapsed FROM stoppages)
WHERE resume_ts IS NOT NULL
GROUP BY lead_cause
