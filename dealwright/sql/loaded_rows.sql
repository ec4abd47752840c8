-- with: latest_records unknown_links
-- The rows of the five entity tables after a full load.
SELECT entity AS table_name, id, false AS is_stub,
       f[CASE entity WHEN 'contacts' THEN 'NAME' WHEN 'activities' THEN 'SUBJECT' ELSE 'TITLE' END].as_text AS label,
       f[if(entity = 'activities', 'RESPONSIBLE_ID', 'ASSIGNED_BY_ID')].as_parent AS manager_id,
       modified, true AS landed
FROM latest_records WHERE is_loaded
UNION ALL
SELECT entity, id, is_stub, label, manager_id, modified, false
FROM stored_rows ANTI JOIN latest_records USING (entity, id)
UNION ALL
SELECT DISTINCT parent_table, parent_id, true, label, NULL, NULL, false FROM unknown_links
