SELECT cause, seq, event_ts, downtime_min FROM downtime_history
