-- with: landed_records
SELECT page_id, record_position, entity, id, modified_utc
FROM landed_records WHERE is_loaded AND id IS NOT NULL AND modified_utc > TIMESTAMP '2025-10-31'
