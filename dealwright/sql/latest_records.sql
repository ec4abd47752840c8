-- with: landed_records
-- The last keyed record of each entity and id.
SELECT * FROM landed_records WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY entity, id)
