-- with: deal_activities
SELECT first_type, second_type, third_type, count(*) AS occurrences,
       count(DISTINCT deal_id) FILTER (stage_semantic_id = 'S') AS won_deals,
       count(DISTINCT deal_id) FILTER (stage_semantic_id = 'F') AS lost_deals,
       100 * won_deals / (won_deals + lost_deals) AS win_rate
FROM (
    SELECT deal_id, stage_semantic_id, type_id AS first_type, lead(type_id) OVER steps AS second_type,
           lead(type_id, 2) OVER steps AS third_type
    FROM deal_activities WHERE stage_semantic_id IN ('S', 'F') AND created IS NOT NULL AND type_id IS NOT NULL
    WINDOW steps AS (PARTITION BY deal_id ORDER BY created, id)
)
WHERE third_type IS NOT NULL
GROUP BY first_type, second_type, third_type
