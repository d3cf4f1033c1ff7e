-- let series = stored_series
SELECT cause, event_ts, seq, downtime_min, prev_downtime FROM features
