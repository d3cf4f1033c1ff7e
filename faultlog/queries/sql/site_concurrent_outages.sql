WITH down AS (
    SELECT site, start_ts, end_ts
    FROM stoppages JOIN machines USING (machine_id)
    WHERE site IS NOT NULL
), spans AS (
    SELECT site, ts, epoch(lead(ts) OVER (PARTITION BY site ORDER BY ts) - ts) / 60 AS span_min
    FROM (SELECT DISTINCT site, unnest([start_ts, end_ts]) AS ts FROM down)
), levels AS (
    SELECT site, ts, span_min, count(*) AS n_down
    FROM spans JOIN down USING (site)
    WHERE start_ts <= ts AND ts < end_ts
    GROUP BY ALL
)
SELECT site, max(n_down) AS peak_down, first(ts ORDER BY n_down DESC, ts) AS peak_ts,
       sum(span_min) AS any_down_min,
       coalesce(sum(span_min) FILTER (n_down > 1), 0) AS multi_down_min
FROM levels
GROUP BY site
