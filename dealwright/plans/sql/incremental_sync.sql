-- with: recent_records latest_records landed_links stored_rows
WITH loaded AS (FROM recent_records WHERE entity IN ('contacts', 'deals', 'activities'))
SELECT r.entity AS table_name, r.id, if(s.id IS NULL, 'inserted', 'updated') AS action, r.modified,
       if(r.entity = 'deals', f['TYPE_ID'].as_text, NULL) AS deal_type_id,
       if(r.entity = 'deals', f['CATEGORY_ID'].as_integer, NULL) AS deal_category_id
FROM loaded r LEFT JOIN stored_rows s ON s.entity = r.entity AND s.id = r.id
UNION ALL
SELECT DISTINCT parent_table, parent_id, 'stub', NULL, NULL, NULL
FROM landed_links l
WHERE entity != 'companies' AND modified_utc > TIMESTAMP '2025-10-31'
  AND NOT EXISTS (FROM stored_rows s WHERE s.entity = l.parent_table AND s.id = l.parent_id)
  AND NOT EXISTS (FROM loaded r WHERE r.entity = l.parent_table AND r.id = l.parent_id)
UNION ALL
SELECT 'deals', d.id, 'backfilled', d.date_modify, f['TYPE_ID'].as_text, f['CATEGORY_ID'].as_integer
FROM deals d JOIN latest_records r ON r.entity = 'deal_detail' AND r.id = d.id
WHERE (d.type_id IS NULL OR d.category_id IS NULL) AND d.id NOT IN (SELECT id FROM loaded WHERE entity = 'deals')
