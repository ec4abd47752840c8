-- with: deal_activities usable_rules
-- The objections and pain points of every deal.
SELECT d.id AS deal_id,
       coalesce(list_sort(list(DISTINCT label) FILTER (kind = 'objection')), []) AS detected_objections,
       coalesce(list_sort(list(DISTINCT label) FILTER (kind = 'pain_point')), []) AS detected_pain_points
FROM deals d
LEFT JOIN (
    SELECT deal_id, kind, label
    FROM (SELECT deal_id, unnest([lower(description), lower(call_transcript)]) AS text FROM deal_activities)
    JOIN usable_rules ON kind IN ('objection', 'pain_point') AND contains(text, phrase)
) ON deal_id = d.id
GROUP BY d.id
