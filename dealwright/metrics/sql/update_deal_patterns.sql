-- with: measured_deals
SELECT deal_id, total_activities, calls_count, calls_incoming, calls_outgoing, emails_count, emails_incoming,
       emails_outgoing, meetings_count, tasks_count, total_call_duration, avg_call_duration, touches_count,
       last_activity_date, deal_duration_seconds, days_to_close
FROM measured_deals
