-- let lines = log_lines
SELECT seq, machine_id, cause, event_ts, resume_ts, downtime_min FROM logged_outages
