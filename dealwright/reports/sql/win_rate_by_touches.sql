-- with: measured_deals
SELECT touches_count, count(*) AS deals_count, 100 * count(*) FILTER (stage_semantic_id = 'S') / count(*) AS win_rate
FROM measured_deals GROUP BY touches_count
