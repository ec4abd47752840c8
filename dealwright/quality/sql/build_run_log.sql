-- with: landed_records stored_rows
WITH runs AS (
    SELECT run_id, entity, min(fetched_at) AS started_at, max(fetched_at) AS finished_at,
           list_has_all(coalesce(list(page_start) FILTER (NOT failed), []), generate_series(0, max(page_start), 50))
               AS whole
    FROM landed_pages WHERE is_loaded GROUP BY ALL
), judged AS (
    SELECT run_id, r.entity, seq, r.id,
           s.id IS NULL AND seq = min(seq) OVER (PARTITION BY r.entity, r.id) AS inserts
    FROM landed_records r LEFT JOIN stored_rows s ON s.entity = r.entity AND s.id = r.id
)
SELECT run_id, entity AS entity_type, started_at, finished_at, if(whole, 'completed', 'failed') AS status,
       count(id) AS records_processed, count(id) FILTER (inserts) AS records_inserted,
       count(id) FILTER (NOT inserts) AS records_updated, count(seq) - count(id) AS records_failed
FROM runs LEFT JOIN judged USING (run_id, entity)
GROUP BY ALL
