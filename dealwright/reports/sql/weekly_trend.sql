WITH weeks AS (
    SELECT date_trunc('week', date_create)::DATE AS week_start, count(*) AS created_deals,
           count(*) FILTER (stage_semantic_id = 'S') AS won_deals,
           count(*) FILTER (stage_semantic_id = 'F') AS lost_deals,
           (sum(opportunity) FILTER (stage_semantic_id = 'S'))::DECIMAL(30, 4) AS won_amount
    FROM deals GROUP BY week_start
)
SELECT w.*, if(w.week_start IS NULL, NULL, w.created_deals - coalesce(b.created_deals, 0)) AS created_change
FROM weeks w LEFT JOIN weeks b ON b.week_start = w.week_start - 7
