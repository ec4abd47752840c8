-- with: scored_activities
SELECT id, deal_id, text_source, sentiment FROM scored_activities
