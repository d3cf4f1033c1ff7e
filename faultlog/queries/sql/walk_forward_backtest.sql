-- let series = stored_series
SELECT seq, cause, event_ts, downtime_min, n_train, predicted_min FROM backtest
