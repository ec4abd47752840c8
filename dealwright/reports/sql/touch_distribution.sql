-- with: measured_deals
SELECT touches_count, count(*) AS deals_count, count(*) FILTER (stage_semantic_id = 'S') AS won_count
FROM measured_deals WHERE touches_count > 0 GROUP BY touches_count
