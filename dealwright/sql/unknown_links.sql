-- with: landed_links stored_rows
-- The landed foreign keys whose parent is neither stored nor landed.
SELECT * FROM landed_links l
WHERE NOT EXISTS (FROM stored_rows s WHERE s.entity = l.parent_table AND s.id = l.parent_id)
  AND NOT EXISTS (FROM landed_records r WHERE r.entity = l.parent_table AND r.id = l.parent_id)
