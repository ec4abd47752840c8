-- with: latest_records stored_rows
SELECT entity,
       CASE WHEN seq IS NULL THEN 'not_listed' WHEN is_stub IS NULL THEN 'missing' WHEN is_stub THEN 'stub'
            WHEN s.modified IS NULL OR r.modified IS NULL THEN 'unknown'
            WHEN s.modified < r.modified THEN 'outdated' WHEN s.modified > r.modified THEN 'ahead'
            ELSE 'current' END AS state,
       count(*) AS ids
FROM stored_rows s FULL JOIN latest_records r USING (entity, id)
WHERE entity IN ('companies', 'contacts', 'deals', 'activities')
GROUP BY ALL
