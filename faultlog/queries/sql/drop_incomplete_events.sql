SELECT seq, machine_id, cause, event_ts, downtime_min FROM complete_history
