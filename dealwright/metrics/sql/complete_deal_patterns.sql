-- with: measured_deals deal_replies deal_gaps deal_scores open_deal_forecast deal_keywords deal_tags
SELECT deal_id, total_activities, calls_count, calls_incoming, calls_outgoing, emails_count, emails_incoming,
       emails_outgoing, meetings_count, messages_count, tasks_count, avg_response_seconds,
       floor(first_wait)::BIGINT AS first_contact_seconds, deal_duration_seconds, days_to_close,
       total_call_duration, avg_call_duration, max_call_duration, touches_count, last_activity_date,
       longest_silence_days, sentiment_score, positive_ratio, win_probability, predicted_close_date, risk_score,
       coalesce(keywords, []) AS top_keywords, detected_objections, detected_pain_points
FROM measured_deals
LEFT JOIN deal_replies USING (deal_id)
LEFT JOIN deal_gaps USING (deal_id)
LEFT JOIN deal_scores USING (deal_id)
LEFT JOIN open_deal_forecast USING (deal_id)
LEFT JOIN deal_tags USING (deal_id)
LEFT JOIN (
    SELECT deal_id, list(keyword ORDER BY keyword_rank) AS keywords FROM deal_keywords GROUP BY deal_id
) USING (deal_id)
