SELECT assigned_by_id, count(*) AS total_deals, count(*) FILTER (stage_semantic_id = 'S') AS won_deals,
       count(*) FILTER (stage_semantic_id = 'F') AS lost_deals, 100 * won_deals / total_deals AS win_rate
FROM deals GROUP BY assigned_by_id
