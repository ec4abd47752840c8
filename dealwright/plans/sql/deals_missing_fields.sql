SELECT id, type_id, category_id FROM deals WHERE type_id IS NULL OR category_id IS NULL
