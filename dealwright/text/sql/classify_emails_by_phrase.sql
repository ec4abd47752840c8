-- with: usable_rules
SELECT id AS activity_id, coalesce(label, 'other') AS email_class, count(phrase)::INT AS matched_phrases
FROM (SELECT id, lower(subject) AS subject, lower(description) AS description FROM activities WHERE type_id = 4)
LEFT JOIN (FROM usable_rules WHERE kind = 'email_class') ON contains(subject, phrase) OR contains(description, phrase)
GROUP BY id, label
QUALIFY row_number() OVER (PARTITION BY id ORDER BY matched_phrases DESC, label) = 1
