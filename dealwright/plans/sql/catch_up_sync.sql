-- with: landed_links stored_rows
WITH passing AS (
    FROM landed_records r
    WHERE entity IN ('contacts', 'deals', 'activities') AND id IS NOT NULL AND NOT EXISTS (
        FROM sync_log
        WHERE entity_type = r.entity AND status = 'completed' AND started_at >= coalesce(modified_utc, '-infinity')
    )
), loaded AS (
    FROM passing QUALIFY seq = max(seq) OVER (PARTITION BY entity, id)
), new_deals AS (
    SELECT id, f['DATE_CREATE'].as_time AS date_create, f['CLOSEDATE'].as_time AS closedate
    FROM loaded WHERE entity = 'deals'
), new_activities AS (
    SELECT id, f['OWNER_TYPE_ID'].as_integer AS owner_type_id, f['OWNER_ID'].as_integer AS owner_id,
           f['CREATED'].as_time AS created
    FROM loaded WHERE entity = 'activities'
)
SELECT r.entity AS table_name, r.id, if(s.id IS NULL, 'inserted', 'updated') AS action, r.modified
FROM loaded r LEFT JOIN stored_rows s ON s.entity = r.entity AND s.id = r.id
UNION ALL BY NAME
SELECT DISTINCT parent_table AS table_name, parent_id AS id, 'stub' AS action
FROM landed_links l SEMI JOIN passing USING (page_id, record_position)
WHERE NOT EXISTS (FROM stored_rows s WHERE s.entity = l.parent_table AND s.id = l.parent_id)
  AND NOT EXISTS (FROM loaded r WHERE r.entity = l.parent_table AND r.id = l.parent_id)
UNION ALL BY NAME
SELECT 'deal_patterns' AS table_name, d.id, 'refreshed' AS action, count(a.id) AS total_activities,
       count(DISTINCT created::DATE) AS touches_count, max(created) AS last_activity_date,
       any_value((epoch_us(closedate) - epoch_us(date_create)) // 86400000000)::INT AS days_to_close
FROM (FROM new_deals UNION ALL SELECT id, date_create, closedate FROM deals ANTI JOIN new_deals USING (id)) d
LEFT JOIN (
    FROM new_activities
    UNION ALL SELECT id, owner_type_id, owner_id, created FROM activities ANTI JOIN new_activities USING (id)
) a ON a.owner_type_id = 2 AND a.owner_id = d.id
WHERE d.id IN (
    SELECT id FROM new_deals
    UNION SELECT owner_id FROM new_activities WHERE owner_type_id = 2
    UNION SELECT owner_id FROM activities SEMI JOIN new_activities USING (id) WHERE owner_type_id = 2
)
GROUP BY d.id
