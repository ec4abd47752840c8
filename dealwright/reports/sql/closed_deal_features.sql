-- with: named_deals
SELECT id, title, stage_semantic_id AS outcome, opportunity, touches_count, calls_count, emails_count, days_to_close,
       manager_name AS manager
FROM named_deals WHERE stage_semantic_id IN ('S', 'F')
