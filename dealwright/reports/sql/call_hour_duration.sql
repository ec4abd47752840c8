SELECT hour(created)::INT AS call_hour, count(*) AS calls_count, avg(call_duration / 60) AS avg_minutes
FROM activities WHERE type_id = 2 AND call_duration > 0 GROUP BY call_hour
