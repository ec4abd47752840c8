-- with: landed_pages
WITH kept AS (
    SELECT run_id, entity, page_start, coalesce(json_array_length(doc, '$.result'), 0) AS size,
           trunc(try_cast(json_extract_string(doc, '$.total') AS DOUBLE))::BIGINT AS total
    FROM landed_pages WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY run_id, entity, page_start ORDER BY fetched_at DESC, page_id DESC) = 1
), totals AS (
    SELECT run_id, entity, max(total) AS total, sum(size)::BIGINT AS size, list(page_start) AS starts,
           list(size ORDER BY page_start DESC)[2:] AS inner_sizes
    FROM kept GROUP BY ALL
), runs AS (
    SELECT run_id, entity, count(*) AS pages, count(*) FILTER (failed) AS failed_pages,
           bool_or(NOT failed) AS available,
           last(coalesce(nullif(json_extract_string(doc, '$.error_description'), ''),
                         nullif(json_extract_string(doc, '$.error'), ''), 'unreadable')
                ORDER BY fetched_at, page_id) FILTER (failed) AS error_text,
           max(page_start) AS highest
    FROM landed_pages WHERE is_list GROUP BY ALL
)
SELECT runs.* EXCLUDE (highest), coalesce(total, 0) AS declared_total, coalesce(size, 0) AS returned,
       len(list_filter(generate_series(0, greatest(declared_total - 1, highest), 50),
                       lambda start: NOT list_contains(coalesce(starts, []), start))) AS missing_pages,
       coalesce(list_min(inner_sizes) < 50, false) AS short_page,
       declared_total > 0 AND returned >= declared_total AS total_reached, returned > declared_total AS total_invalid
FROM runs LEFT JOIN totals USING (run_id, entity)
