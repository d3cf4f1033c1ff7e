SELECT * FROM resumes WHERE received_at <= resume_ts + INTERVAL 60 MINUTE
