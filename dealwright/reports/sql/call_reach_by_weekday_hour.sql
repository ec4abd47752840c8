SELECT d::INT AS call_weekday, h::INT AS call_hour, count(id) AS calls_count,
       count(*) FILTER (call_duration > 0) AS answered_count,
       100 * answered_count / nullif(calls_count, 0) AS reach_rate
FROM (SELECT d, unnest(range(24)) AS h FROM range(1, 8) AS days(d))
LEFT JOIN (FROM activities WHERE type_id = 2 AND direction = 1 AND call_duration IS NOT NULL)
    ON isodow(created) = d AND hour(created) = h
GROUP BY d, h
