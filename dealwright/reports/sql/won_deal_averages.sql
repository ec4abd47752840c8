-- with: measured_deals
SELECT avg(touches_count) AS avg_touches, avg(calls_count) AS avg_calls, avg(emails_count) AS avg_emails,
       avg(days_to_close) AS avg_days, avg(total_call_duration / 60) AS avg_call_minutes
FROM measured_deals WHERE stage_semantic_id = 'S'
