-- with: latest_records stored_rows
SELECT r.id, f['TITLE'].as_text AS title, f['COMPANY_TYPE'].as_text AS company_type, s.industry,
       f['PHONE'].as_first AS phone, f['EMAIL'].as_first AS email, f['WEB'].as_text AS web,
       f['ADDRESS'].as_text AS address, f['ASSIGNED_BY_ID'].as_parent AS assigned_by_id,
       f['CREATED_BY_ID'].as_parent AS created_by_id, f['DATE_CREATE'].as_time AS date_create,
       modified AS date_modify, if(s.id IS NULL, TIMESTAMP '2025-11-01', s.created_at) AS created_at,
       false AS is_stub
FROM latest_records r LEFT JOIN companies s ON s.id = r.id WHERE entity = 'companies'
UNION ALL BY NAME
SELECT c.* EXCLUDE (raw_data), is_stub
FROM companies c JOIN stored_rows s ON s.entity = 'companies' AND s.id = c.id
WHERE c.id NOT IN (SELECT id FROM latest_records WHERE entity = 'companies')
