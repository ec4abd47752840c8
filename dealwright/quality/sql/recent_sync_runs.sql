SELECT id, entity_type, sync_type, status, records_processed, started_at, finished_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM sync_log ORDER BY started_at DESC NULLS FIRST, id DESC LIMIT 20
