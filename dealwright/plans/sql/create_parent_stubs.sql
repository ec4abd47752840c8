-- with: unknown_links
SELECT parent_table AS table_name, parent_id AS id, label, count(*) AS reference_count,
       if(parent_table = 'managers', true, NULL) AS active, if(parent_table = 'managers', false, NULL) AS is_admin
FROM unknown_links
GROUP BY parent_table, parent_id, label
