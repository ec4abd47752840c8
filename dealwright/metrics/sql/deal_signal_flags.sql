-- with: measured_deals deal_gaps
SELECT deal_id, coalesce(first_wait < 7200, false) AS fast_first_contact,
       coalesce(hours <= 72, false) AS regular_touches, meetings_count > 0 AS had_meeting,
       coalesce(mean_call > 300, false) AS long_calls, coalesce(hours > 168, false) AS long_pause,
       touches_count < 5 AS few_touches, emails_count > 0 AND calls_count = 0 AS email_only,
       NOT had_meeting AS no_meeting
FROM measured_deals LEFT JOIN deal_gaps USING (deal_id)
