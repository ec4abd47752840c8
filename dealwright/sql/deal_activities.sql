-- The activities of stored deals.
SELECT d.id AS deal_id, d.stage_semantic_id, d.date_create, a.*
FROM deals d JOIN activities a ON a.owner_type_id = 2 AND a.owner_id = d.id
