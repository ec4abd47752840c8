-- with: deal_leads
WITH runs AS (
    SELECT id, date_create, stage_semantic_id, closedate,
           unnest([1, 3, 4]) AS owner_type_id, unnest([lead_id, contact_id, company_id]) AS owner_id
    FROM deal_leads
)
SELECT a.id AS activity_id, a.owner_type_id, a.owner_id, count(d.id) AS candidates,
       last(d.id ORDER BY date_create, d.id) AS deal_id
FROM activities a
LEFT JOIN runs d ON d.owner_type_id = a.owner_type_id AND d.owner_id = a.owner_id AND date_create <= created
    AND created::DATE <= CASE WHEN stage_semantic_id = 'P' THEN DATE 'infinity'
                              WHEN stage_semantic_id IN ('S', 'F') THEN closedate::DATE END
WHERE a.owner_type_id IN (1, 3, 4)
GROUP BY ALL
