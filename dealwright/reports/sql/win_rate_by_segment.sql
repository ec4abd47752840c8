SELECT dimension, segment, count(*) AS total_deals, count(*) FILTER (stage_semantic_id = 'S') AS won_deals,
       count(*) FILTER (stage_semantic_id = 'F') AS lost_deals,
       (round(10000 * won_deals / nullif(won_deals + lost_deals, 0)) / 100)::DECIMAL(5, 2) AS win_rate,
       (sum(opportunity) FILTER (stage_semantic_id = 'S'))::DECIMAL(30, 4) AS won_amount
FROM (
    SELECT stage_semantic_id, opportunity, unnest(['overall', 'manager', 'utm_source', 'company_type']) AS dimension,
           unnest([NULL, d.assigned_by_id::VARCHAR, utm_source, company_type]) AS segment
    FROM deals d LEFT JOIN companies c ON c.id = d.company_id
)
GROUP BY dimension, segment
