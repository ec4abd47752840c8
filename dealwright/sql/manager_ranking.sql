-- with: measured_deals
-- Every manager's totals.
SELECT m.id, m.name || ' ' || m.last_name AS manager_name, count(d.id) AS total_deals,
       count(*) FILTER (stage_semantic_id = 'S') AS won_deals,
       count(*) FILTER (stage_semantic_id = 'F') AS lost_deals,
       (round(10000 * won_deals / nullif(won_deals + lost_deals, 0)) / 100)::DECIMAL(5, 2) AS win_rate,
       (sum(opportunity) FILTER (stage_semantic_id = 'S'))::DECIMAL(30, 4) AS total_revenue,
       avg(touches_count) AS avg_touches, avg(days_to_close) AS avg_days_to_close
FROM managers m LEFT JOIN measured_deals d ON d.assigned_by_id = m.id
GROUP BY m.id, m.name, m.last_name
