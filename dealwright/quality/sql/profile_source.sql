-- with: latest_records
SELECT 'entity' AS section, item, (SELECT count(*) FROM latest_records WHERE entity = item) AS records,
       EXISTS (FROM landed_pages WHERE entity = item AND NOT failed) AS available, NULL::INT AS bar_length
FROM unnest(['companies', 'contacts', 'deals', 'activities', 'leads', 'telephony']) AS items(item)
UNION ALL
SELECT 'activity_type', item,
       (SELECT count(*) FROM latest_records WHERE entity = 'activities' AND f['TYPE_ID'].as_integer = code), NULL, NULL
FROM (VALUES ('meeting', 1), ('call', 2), ('task', 3), ('email', 4)) AS items(item, code)
UNION ALL
SELECT 'deal_year', y::VARCHAR, count(id), NULL, least(count(id) // 100, 50)::INT
FROM range(2021, 2026) AS years(y)
LEFT JOIN (FROM latest_records WHERE entity = 'deals') ON year(f['DATE_CREATE'].as_time) = y
GROUP BY y
