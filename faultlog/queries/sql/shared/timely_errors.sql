SELECT * FROM errors WHERE received_at <= event_ts + INTERVAL 60 MINUTE
