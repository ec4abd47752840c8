WITH stages AS (
    SELECT s.id AS stage_id, s.category_id, s.name AS stage_name, count(d.id) AS deals_count,
           sum(opportunity)::DECIMAL(30, 4) AS amount, coalesce(sort_order, 500) AS place,
           semantics IS DISTINCT FROM 'F' AS alive
    FROM deal_stages s LEFT JOIN deals d ON d.stage_id = s.id GROUP BY ALL
)
SELECT s.stage_id, s.category_id, s.stage_name, s.deals_count, s.amount,
       (sum(o.deals_count) FILTER (o.place >= s.place))::BIGINT AS reached_deals,
       reached_deals / nullif(sum(o.deals_count), 0) AS reached_share
FROM stages s LEFT JOIN stages o ON s.alive AND o.alive AND o.category_id IS NOT DISTINCT FROM s.category_id
GROUP BY s.stage_id, s.category_id, s.stage_name, s.deals_count, s.amount
