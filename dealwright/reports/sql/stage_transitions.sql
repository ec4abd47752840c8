-- with: landed_records
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT id) AS deals_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS move_share
FROM (
    SELECT id, lag(stage_id) OVER (PARTITION BY id ORDER BY seq) AS from_stage, stage_id AS to_stage
    FROM (
        SELECT id, stage_id, 0 AS seq FROM deals
        UNION ALL SELECT id, f['STAGE_ID'].as_text, seq FROM landed_records WHERE entity = 'deals'
    )
    WHERE id IS NOT NULL AND stage_id IS NOT NULL
)
WHERE from_stage != to_stage
GROUP BY from_stage, to_stage
