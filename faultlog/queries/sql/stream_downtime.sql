SELECT * FROM timely_outages WHERE resume_ts IS NOT NULL
