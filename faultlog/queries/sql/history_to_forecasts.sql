-- let series = fleet_file_series
SELECT cause, n_events, last_ts AS event_ts, predicted_min FROM models
