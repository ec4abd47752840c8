-- with: latest_records
SELECT d.id, if(r.id IS NULL, d.type_id, f['TYPE_ID'].as_text) AS type_id,
       if(r.id IS NULL, d.category_id, f['CATEGORY_ID'].as_integer) AS category_id, r.id IS NOT NULL AS patched
FROM deals d LEFT JOIN (FROM latest_records WHERE entity = 'deal_detail') r ON r.id = d.id
WHERE d.type_id IS NULL OR d.category_id IS NULL
