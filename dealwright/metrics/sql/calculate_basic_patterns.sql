-- with: deal_activities
SELECT deal_id, count(*) AS touches_count, count(*) FILTER (type_id = 2) AS calls_count,
       count(*) FILTER (type_id = 4) AS emails_count, count(*) FILTER (type_id = 1) AS meetings_count,
       avg(nullif(call_duration, 0)) AS avg_call_duration, min(created) AS first_activity_date,
       max(created) AS last_activity_date
FROM deal_activities GROUP BY deal_id
