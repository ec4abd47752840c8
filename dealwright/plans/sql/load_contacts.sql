-- with: latest_records stored_rows
SELECT r.id, f['NAME'].as_text AS name, f['SECOND_NAME'].as_text AS second_name,
       f['LAST_NAME'].as_text AS last_name,
       nullif(concat_ws(' ', f['NAME'].as_text, f['SECOND_NAME'].as_text, f['LAST_NAME'].as_text), '') AS full_name,
       f['POST'].as_text AS post, f['COMPANY_ID'].as_parent AS company_id, f['PHONE'].as_first AS phone,
       f['EMAIL'].as_first AS email, f['BIRTHDATE'].as_time::DATE AS birthdate, f['SOURCE_ID'].as_text AS source_id,
       f['SOURCE_DESCRIPTION'].as_text AS source_description, f['ASSIGNED_BY_ID'].as_parent AS assigned_by_id,
       f['CREATED_BY_ID'].as_parent AS created_by_id, f['DATE_CREATE'].as_time AS date_create,
       modified AS date_modify, if(s.id IS NULL, TIMESTAMP '2025-11-01', s.created_at) AS created_at,
       false AS is_stub
FROM latest_records r LEFT JOIN contacts s ON s.id = r.id WHERE entity = 'contacts'
UNION ALL BY NAME
SELECT c.* EXCLUDE (raw_data), is_stub
FROM contacts c JOIN stored_rows s ON s.entity = 'contacts' AND s.id = c.id
WHERE c.id NOT IN (SELECT id FROM latest_records WHERE entity = 'contacts')
