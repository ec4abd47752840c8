-- with: stored_rows
WITH foreign_keys AS (
    UNPIVOT (
        SELECT 'companies' AS table_name, id, assigned_by_id, created_by_id FROM companies
        UNION ALL BY NAME SELECT 'contacts' AS table_name, id, company_id, assigned_by_id, created_by_id FROM contacts
        UNION ALL BY NAME
        SELECT 'deals' AS table_name, id, company_id, contact_id, assigned_by_id, created_by_id, modify_by_id
        FROM deals
        UNION ALL BY NAME SELECT 'activities' AS table_name, id, responsible_id, author_id, editor_id FROM activities
    ) ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE parent_id
), links AS (
    SELECT table_name, id, column_name, 'foreign_key' AS violation,
           CASE column_name WHEN 'company_id' THEN 'companies' WHEN 'contact_id' THEN 'contacts' ELSE 'managers' END
               AS parent_table,
           parent_id
    FROM foreign_keys
    UNION ALL
    SELECT 'activities', id, 'owner_id', 'orphan_owner', ['deals', 'contacts', 'companies'][owner_type_id - 1], owner_id
    FROM activities WHERE owner_type_id IN (2, 3, 4) AND owner_id IS NOT NULL
)
SELECT l.* FROM links l ANTI JOIN stored_rows s ON s.entity = l.parent_table AND s.id = l.parent_id
