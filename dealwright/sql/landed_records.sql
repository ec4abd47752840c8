-- with: landed_fields
-- Every record with its id, its modification time and the map f of its read fields.
SELECT o.*, f, f['ID'].as_integer AS id,
       f[if(entity = 'activities', 'LAST_UPDATED', 'DATE_MODIFY')].as_time AS modified,
       f[if(entity = 'activities', 'LAST_UPDATED', 'DATE_MODIFY')].as_instant AS modified_utc
FROM landed_objects o
LEFT JOIN (SELECT seq, map_from_entries(list((name, v))) AS f FROM landed_fields v GROUP BY seq) USING (seq)
