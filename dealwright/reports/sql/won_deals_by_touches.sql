-- with: measured_deals
SELECT touches_count, deals_count, (sign(units) * ((abs(units) + 50 * n) // (100 * n)) * 0.01)::DECIMAL(20, 2)
           AS avg_deal_size
FROM (
    SELECT touches_count, count(*) AS deals_count, (sum(opportunity) * 10000)::BIGINT AS units,
           count(opportunity) AS n
    FROM measured_deals WHERE stage_semantic_id = 'S' GROUP BY touches_count
)
