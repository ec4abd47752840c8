-- with: landed_links stored_rows
SELECT parent_id AS id, count(*) AS reference_count,
       CASE WHEN is_stub THEN 'stub' WHEN s.id IS NOT NULL THEN 'stored' ELSE 'unknown' END AS state
FROM landed_links LEFT JOIN (FROM stored_rows WHERE entity = 'managers') s ON s.id = parent_id
WHERE parent_table = 'managers'
GROUP BY ALL
