SELECT machine_id, start_ts, lead_cause, resume_ts, downtime_min, n_errors, causes FROM stoppages
