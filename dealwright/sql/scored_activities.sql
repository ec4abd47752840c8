-- with: usable_rules
-- The phrase sentiment of every activity that has a description.
SELECT id, if(owner_type_id = 2, owner_id, NULL) AS deal_id, responsible_id, created,
       if(call_transcript != '', 'transcript', 'description') AS text_source,
       coalesce(avg(CASE label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END), 0) AS sentiment
FROM (SELECT *, lower(coalesce(nullif(call_transcript, ''), description)) AS text FROM activities)
LEFT JOIN (FROM usable_rules WHERE kind = 'sentiment') ON contains(text, phrase)
WHERE description IS NOT NULL
GROUP BY ALL
