-- with: measured_deals deal_gaps
SELECT assigned_by_id, count(*) AS total_deals, count(first_wait) AS called_deals,
       count(*) FILTER (first_wait < 7200) AS fast_deals, median(first_wait) AS median_wait_seconds,
       count(*) FILTER (hours > 168) AS paused_deals,
       count(*) FILTER (title IS NOT NULL AND opportunity IS NOT NULL AND contact_id IS NOT NULL
                        AND company_id IS NOT NULL AND source_id IS NOT NULL) AS complete_deals
FROM measured_deals LEFT JOIN deal_gaps USING (deal_id)
GROUP BY assigned_by_id
