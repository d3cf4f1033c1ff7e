SELECT o.*,
       CASE WHEN w.seq IS NULL THEN 'inserted'
            WHEN w.resume_ts IS NULL AND o.resume_ts IS NOT NULL THEN 'closed'
            WHEN o.resume_ts < w.resume_ts THEN 'shortened'
            ELSE 'unchanged' END AS change
FROM outages o LEFT JOIN week_old_outages w ON w.seq = o.seq
