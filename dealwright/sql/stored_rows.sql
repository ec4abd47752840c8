-- The rows of the five entity tables in one list.
SELECT * EXCLUDE (raw_data), coalesce(json_exists(try_cast(raw_data AS JSON), '$.note'), false) AS is_stub
FROM (
    SELECT 'companies' AS entity, id, title AS label, assigned_by_id AS manager_id, date_modify AS modified, raw_data
    FROM companies
    UNION ALL SELECT 'managers', id, name, NULL, NULL, raw_data FROM managers
    UNION ALL SELECT 'contacts', id, name, assigned_by_id, date_modify, raw_data FROM contacts
    UNION ALL SELECT 'deals', id, title, assigned_by_id, date_modify, NULL FROM deals
    UNION ALL SELECT 'activities', id, subject, responsible_id, last_updated, NULL FROM activities
)
