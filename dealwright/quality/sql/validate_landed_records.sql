-- with: unknown_links
SELECT page_id, record_position, name AS field_name, entity, id, 'unknown_parent' AS violation, parent_id
FROM unknown_links
UNION ALL
SELECT page_id, record_position, 'ID', entity, id, if(id IS NULL, 'missing_key', 'duplicate_key'), NULL
FROM landed_records WHERE is_loaded
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY page_id, id ORDER BY record_position) > 1
