SELECT machine_id,
       row_number() OVER (
           PARTITION BY machine_id ORDER BY similarity DESC, resume_ts DESC, match_machine_id
       )::INT AS position,
       start_ts, match_machine_id, match_start_ts, similarity, match_downtime_min
FROM (
    SELECT o.machine_id, o.start_ts, c.resume_ts, c.machine_id AS match_machine_id,
           c.start_ts AS match_start_ts, c.downtime_min AS match_downtime_min,
           len(list_intersect(o.causes, c.causes)) / len(list_distinct(o.causes || c.causes))
               AS similarity
    FROM stoppages o JOIN stoppages c ON list_has_any(o.causes, c.causes)
    WHERE o.resume_ts IS NULL AND c.resume_ts IS NOT NULL
)
QUALIFY position <= 5
