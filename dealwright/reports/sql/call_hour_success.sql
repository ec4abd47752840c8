-- with: deal_activities
SELECT hour(created)::INT AS call_hour, count(*) AS calls_count,
       100 * count(*) FILTER (stage_semantic_id = 'S') / count(*) AS success_rate
FROM deal_activities WHERE type_id = 2 GROUP BY call_hour
