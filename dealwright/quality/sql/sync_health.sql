SELECT entity_type, count(*) AS runs, count(*) FILTER (status = 'completed') AS completed_runs,
       count(*) FILTER (status = 'failed') AS failed_runs,
       count(*) FILTER (status = 'running' AND started_at < TIMESTAMP '2025-10-29 18:00:00') AS stuck_runs,
       sum(records_processed) FILTER (timed) / sum(seconds) FILTER (timed) AS records_per_second,
       max(finished_at) FILTER (status = 'completed') AS last_completed_at,
       coalesce(last_completed_at >= TIMESTAMP '2025-10-29', false) AS is_fresh
FROM (
    SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
           status = 'completed' AND records_processed IS NOT NULL AND seconds > 0 AS timed
    FROM sync_log
)
GROUP BY entity_type
