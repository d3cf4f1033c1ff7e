-- let series = stored_series
SELECT seq, cause, event_ts, downtime_min, event_no, prev_downtime, prev_mean FROM features
