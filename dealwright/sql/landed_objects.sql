-- with: landed_pages
-- The JSON object of every record, numbered in fetch order.
SELECT * EXCLUDE (elements), row_number() OVER (ORDER BY fetched_at, page_id, record_position) AS seq
FROM (
    SELECT *, unnest(elements) AS record, (generate_subscripts(elements, 1) - 1)::INT AS record_position
    FROM (
        SELECT * EXCLUDE (doc),
               CASE WHEN is_list AND json_type(doc, '$.result') = 'ARRAY' THEN json_extract(doc, '$.result[*]')
                    WHEN entity IN ('deal_detail', 'company_detail') AND len(json_keys(doc, '$.result')) > 0
                    THEN [json_extract(doc, '$.result')] END AS elements
        FROM landed_pages
        WHERE NOT failed
    )
)
WHERE json_type(record) = 'OBJECT'
