-- with: landed_pages measured_deals
SELECT id, json_extract_string(doc, '$.error') IS DISTINCT FROM 'NOT_FOUND' AS deal_kept, deal_kept AS metrics_kept,
       total_activities AS activities_kept
FROM measured_deals
LEFT JOIN (
    FROM landed_pages WHERE entity = 'deal_detail'
    QUALIFY row_number() OVER (PARTITION BY entity_filter ORDER BY fetched_at DESC, page_id DESC) = 1
) ON entity_filter = id::VARCHAR
