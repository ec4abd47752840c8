-- with: landed_records
SELECT entity, id, count(*) AS records, max(modified_utc) AS modified_utc, cutoff
FROM landed_records
LEFT JOIN (
    SELECT entity_type AS entity, max(started_at) AS cutoff FROM sync_log WHERE status = 'completed' GROUP BY ALL
) USING (entity)
WHERE is_list AND id IS NOT NULL AND (cutoff IS NULL OR modified_utc > cutoff)
GROUP BY entity, id, cutoff
