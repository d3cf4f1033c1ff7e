SELECT machine_id, cause, event_ts, max(seq) AS seq, arg_max(downtime_min, seq) AS downtime_min,
       count(*) AS n_copies, count(DISTINCT downtime_min) > 1 AS conflicting
FROM complete_history
GROUP BY machine_id, cause, event_ts
