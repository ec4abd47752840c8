WITH results AS (
    SELECT entity, entity_filter, fetched_at, page_id, json_extract(doc, '$.result') AS result
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM dictionary_pages)
    WHERE NOT json_exists(doc, '$.error')
), listed AS (
    SELECT *, unnest(elements) AS r, generate_subscripts(elements, 1) AS place
    FROM (
        SELECT *, CASE WHEN json_type(result) = 'ARRAY' THEN json_extract(result, '$[*]')
                       WHEN json_type(result, '$.categories') = 'ARRAY' THEN json_extract(result, '$.categories[*]')
                       WHEN json_type(result, '$.categories') = 'OBJECT' THEN [json_extract(result, '$.categories')]
                       ELSE json_extract(result, '$.*') END AS elements
        FROM results
    )
), categories AS (
    SELECT *, trunc(try_cast(r ->> 'id' AS DOUBLE))::BIGINT AS number
    FROM listed WHERE entity = 'categories' AND number IS NOT NULL
), versions AS (
    SELECT 'category' AS kind, number::VARCHAR AS id,
           coalesce(nullif(r ->> 'name', ''), 'Category ' || number) AS name, NULL::BIGINT AS category_id,
           coalesce(nullif(trunc(try_cast(r ->> 'sort' AS DOUBLE))::INT, 0), 500) AS sort_order,
           NULL AS color, NULL AS semantics, (r ->> 'isDefault') IS NOT DISTINCT FROM 'Y' AS is_default,
           (fetched_at, page_id, place) AS fetch_order
    FROM categories
    UNION ALL
    SELECT if(entity_filter = 'STATUS', 'lead_status', 'stage'), r ->> 'STATUS_ID',
           coalesce(nullif(r ->> 'NAME', ''), r ->> 'STATUS_ID'), number,
           coalesce(nullif(trunc(try_cast(r ->> 'SORT' AS DOUBLE))::INT, 0), 500),
           r ->> 'COLOR', r ->> 'SEMANTICS', NULL, (fetched_at, page_id, place)
    FROM listed LEFT JOIN (SELECT DISTINCT number FROM categories) ON entity_filter = 'DEAL_STAGE_' || number
    WHERE entity = 'statuses' AND (r ->> 'STATUS_ID') != '' AND (entity_filter = 'STATUS' OR number IS NOT NULL)
)
SELECT * EXCLUDE (fetch_order) FROM versions
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetch_order DESC) = 1
UNION ALL
SELECT 'stage', id, name, category_id, sort_order, color, semantics, NULL
FROM deal_stages WHERE id NOT IN (SELECT id FROM versions WHERE kind = 'stage')
