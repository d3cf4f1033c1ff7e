-- let series = stored_series
SELECT cause, event_ts, seq, downtime_min, prev_mean FROM features WHERE event_no > 5
