SELECT 'deals' AS table_name, count(*) AS row_count FROM deals
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'contacts', count(*) FROM contacts
UNION ALL SELECT 'managers', count(*) FROM managers
