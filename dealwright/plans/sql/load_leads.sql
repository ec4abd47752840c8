-- with: latest_records deal_leads
SELECT l.*, count(d.id) AS deals_count, count(*) FILTER (stage_semantic_id = 'S') AS won_deals,
       (sum(d.opportunity) FILTER (stage_semantic_id = 'S'))::DECIMAL(30, 4) AS won_amount
FROM (
    SELECT id, f['TITLE'].as_text AS title, f['STATUS_ID'].as_text AS status_id, f['SOURCE_ID'].as_text AS source_id,
           f['OPPORTUNITY'].as_amount AS opportunity, f['ASSIGNED_BY_ID'].as_parent AS assigned_by_id,
           f['DATE_CREATE'].as_time AS date_create, modified AS date_modify
    FROM latest_records WHERE entity = 'leads'
) l LEFT JOIN deal_leads d ON d.lead_id = l.id
GROUP BY ALL
