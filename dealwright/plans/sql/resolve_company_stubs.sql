-- with: landed_records stored_rows
SELECT c.id, r.id IS NOT NULL AS resolved,
       if(resolved, f['TITLE'].as_text, c.title) AS title,
       if(resolved, f['COMPANY_TYPE'].as_text, c.company_type) AS company_type,
       if(resolved, f['PHONE'].as_first, c.phone) AS phone,
       if(resolved, f['EMAIL'].as_first, c.email) AS email,
       if(resolved, f['ASSIGNED_BY_ID'].as_parent, c.assigned_by_id) AS assigned_by_id,
       if(resolved, f['DATE_CREATE'].as_time, c.date_create) AS date_create,
       (SELECT count(*) FROM deals WHERE company_id = c.id) AS deals_count
FROM companies c
JOIN stored_rows s ON s.entity = 'companies' AND s.id = c.id AND s.is_stub
LEFT JOIN (
    FROM landed_records WHERE entity IN ('companies', 'company_detail') QUALIFY seq = max(seq) OVER (PARTITION BY id)
) r ON r.id = c.id
