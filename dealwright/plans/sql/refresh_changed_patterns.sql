-- with: recent_records
WITH changed_deals AS (
    SELECT id, f['DATE_CREATE'].as_time AS date_create, f['CLOSEDATE'].as_time AS closedate
    FROM recent_records WHERE entity = 'deals'
), changed_activities AS (
    SELECT id, f['OWNER_TYPE_ID'].as_integer AS owner_type_id, f['OWNER_ID'].as_integer AS owner_id,
           f['TYPE_ID'].as_integer AS type_id, f['CREATED'].as_time AS created
    FROM recent_records WHERE entity = 'activities'
), affected AS (
    SELECT id FROM changed_deals
    UNION SELECT owner_id FROM changed_activities WHERE owner_type_id = 2
    UNION SELECT owner_id FROM activities SEMI JOIN changed_activities USING (id) WHERE owner_type_id = 2
)
SELECT d.id AS deal_id, count(affected.id) > 0 AS refreshed, count(a.id) AS total_activities,
       count(*) FILTER (type_id = 2) AS calls_count, count(*) FILTER (type_id = 4) AS emails_count,
       count(*) FILTER (type_id = 1) AS meetings_count, count(DISTINCT created::DATE) AS touches_count,
       max(created) AS last_activity_date,
       any_value((epoch_us(closedate) - epoch_us(date_create)) // 86400000000)::INT AS days_to_close
FROM (
    FROM changed_deals UNION ALL SELECT id, date_create, closedate FROM deals ANTI JOIN changed_deals USING (id)
) d
LEFT JOIN affected ON affected.id = d.id
LEFT JOIN (
    FROM changed_activities
    UNION ALL
    SELECT id, owner_type_id, owner_id, type_id, created FROM activities ANTI JOIN changed_activities USING (id)
) a ON a.owner_type_id = 2 AND a.owner_id = d.id
GROUP BY d.id
