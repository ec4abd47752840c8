-- with: measured_deals
SELECT id, title, assigned_by_id, touches_count, last_activity_date,
       ((epoch_us(TIMESTAMP '2025-11-01') - epoch_us(last_activity_date)) // 86400000000)::INT AS days_no_contact
FROM measured_deals
WHERE stage_semantic_id = 'P' AND touches_count < 5 AND last_activity_date < TIMESTAMP '2025-10-25'
