-- let series = stored_series
SELECT cause, n_train, slope, intercept, last_ts, last_x FROM models
