-- with: latest_records
SELECT r.id, f['TITLE'].as_text AS title, f['TYPE_ID'].as_text AS type_id, f['STAGE_ID'].as_text AS stage_id,
       f['STAGE_SEMANTIC_ID'].as_text AS stage_semantic_id, f['CATEGORY_ID'].as_integer AS category_id,
       f['OPPORTUNITY'].as_amount AS opportunity, coalesce(f['CURRENCY_ID'].as_text, 'RUB') AS currency_id,
       f['TAX_VALUE'].as_amount AS tax_value, f['BEGINDATE'].as_time AS begindate,
       f['CLOSEDATE'].as_time AS closedate, f['DATE_CREATE'].as_time AS date_create, modified AS date_modify,
       coalesce(f['CLOSED'].as_flag, false) AS closed, f['COMPANY_ID'].as_parent AS company_id,
       f['CONTACT_ID'].as_parent AS contact_id, f['ASSIGNED_BY_ID'].as_parent AS assigned_by_id,
       f['CREATED_BY_ID'].as_parent AS created_by_id, f['MODIFY_BY_ID'].as_parent AS modify_by_id,
       f['SOURCE_ID'].as_text AS source_id, f['SOURCE_DESCRIPTION'].as_text AS source_description,
       f['UTM_SOURCE'].as_text AS utm_source, f['UTM_MEDIUM'].as_text AS utm_medium,
       f['UTM_CAMPAIGN'].as_text AS utm_campaign, f['UTM_CONTENT'].as_text AS utm_content,
       f['UTM_TERM'].as_text AS utm_term, if(s.id IS NULL, TIMESTAMP '2025-11-01', s.created_at) AS created_at
FROM latest_records r LEFT JOIN deals s ON s.id = r.id WHERE entity = 'deals'
UNION ALL BY NAME
SELECT * EXCLUDE (raw_data) FROM deals WHERE id NOT IN (SELECT id FROM latest_records WHERE entity = 'deals')
