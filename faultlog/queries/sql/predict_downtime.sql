-- let series = stored_series
SELECT cause, n_events, last_ts AS event_ts, last_x AS prev_mean, predicted_min FROM models
