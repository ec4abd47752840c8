-- with: named_deals
SELECT id, stage_semantic_id AS outcome, title, opportunity, total_activities, calls_count, emails_count,
       touches_count, days_to_close, manager_name, contact_name, company_name
FROM named_deals WHERE stage_semantic_id IN ('S', 'F')
QUALIFY row_number() OVER (PARTITION BY stage_semantic_id ORDER BY id) <= 100
