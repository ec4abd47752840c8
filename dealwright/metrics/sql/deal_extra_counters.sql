-- with: measured_deals
SELECT deal_id, messages_count, max_call_duration FROM measured_deals
