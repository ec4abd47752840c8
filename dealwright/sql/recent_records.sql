-- with: landed_records
-- The last of each id's records that were modified in the 24 hours before the default present time.
SELECT * FROM landed_records
WHERE id IS NOT NULL AND modified_utc > TIMESTAMP '2025-10-31'
QUALIFY seq = max(seq) OVER (PARTITION BY entity, id)
