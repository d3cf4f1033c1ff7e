SELECT greatest((SELECT max(event_ts) FROM errors), (SELECT max(resume_ts) FROM resumes)) AS ts
