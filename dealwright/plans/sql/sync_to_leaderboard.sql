-- with: loaded_rows
WITH loaded_deals AS (
    SELECT id, assigned_by_id, stage_semantic_id, opportunity, date_create, closedate
    FROM deals WHERE id NOT IN (SELECT id FROM latest_records WHERE entity = 'deals')
    UNION ALL
    SELECT id, f['ASSIGNED_BY_ID'].as_parent, f['STAGE_SEMANTIC_ID'].as_text, f['OPPORTUNITY'].as_amount,
           f['DATE_CREATE'].as_time, f['CLOSEDATE'].as_time
    FROM latest_records WHERE entity = 'deals'
), touches AS (
    SELECT owner_id, count(DISTINCT created::DATE) AS days
    FROM (
        SELECT owner_type_id, owner_id, created
        FROM activities WHERE id NOT IN (SELECT id FROM latest_records WHERE entity = 'activities')
        UNION ALL
        SELECT f['OWNER_TYPE_ID'].as_integer, f['OWNER_ID'].as_integer, f['CREATED'].as_time
        FROM latest_records WHERE entity = 'activities'
    )
    WHERE owner_type_id = 2 GROUP BY owner_id
)
SELECT l.id, any_value(m.name || ' ' || m.last_name) AS manager_name, count(d.id) AS total_deals,
       count(*) FILTER (stage_semantic_id = 'S') AS won_deals,
       count(*) FILTER (stage_semantic_id = 'F') AS lost_deals,
       (round(10000 * won_deals / nullif(won_deals + lost_deals, 0)) / 100)::DECIMAL(5, 2) AS win_rate,
       (sum(opportunity) FILTER (stage_semantic_id = 'S'))::DECIMAL(30, 4) AS total_revenue,
       avg(coalesce(days, 0)) FILTER (d.id IS NOT NULL) AS avg_touches,
       avg((epoch_us(closedate) - epoch_us(date_create)) // 86400000000) AS avg_days_to_close
FROM loaded_rows l
LEFT JOIN managers m ON m.id = l.id
LEFT JOIN loaded_deals d ON d.assigned_by_id = l.id
LEFT JOIN touches ON owner_id = d.id
WHERE l.table_name = 'managers'
GROUP BY l.id
