-- with: measured_deals
SELECT deal_id, first_call_at, floor(first_wait)::BIGINT AS first_contact_seconds FROM measured_deals
