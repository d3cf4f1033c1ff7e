-- let series = stored_series
SELECT cause, n_events, event_ts, prev_mean FROM features WHERE event_no = n_events
