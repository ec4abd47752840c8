-- with: deal_activities
-- Each deal's incoming activities and their waits for an answer.
SELECT i.deal_id, count(*) AS incoming_count, count(o.created) AS answered_count,
       avg((epoch_us(o.created) - epoch_us(i.created)) / 1e6) AS avg_response_seconds
FROM (FROM deal_activities WHERE direction = 2 AND created IS NOT NULL) i
ASOF LEFT JOIN (FROM deal_activities WHERE direction = 1 AND created IS NOT NULL) o
    ON o.deal_id = i.deal_id AND i.created < o.created
GROUP BY i.deal_id
