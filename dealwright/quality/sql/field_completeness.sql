SELECT table_name, column_name, count(*) AS total_rows,
       count(*) FILTER (json_extract_string(doc, column_name) != '') AS filled_rows,
       filled_rows / total_rows AS filled_share
FROM (
    SELECT *, unnest(json_keys(doc)) AS column_name
    FROM (
        SELECT 'companies' AS table_name, to_json(t) AS doc FROM companies t
        UNION ALL SELECT 'contacts', to_json(t) FROM contacts t
        UNION ALL SELECT 'deals', to_json(t) FROM deals t
        UNION ALL SELECT 'activities', to_json(t) FROM activities t
    )
)
WHERE column_name NOT IN ('id', 'raw_data', 'created_at')
GROUP BY table_name, column_name
