-- with: usable_rules
WITH stop_words AS (
    SELECT phrase FROM usable_rules WHERE kind = 'stop_word'
), terms AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS needed
    FROM (
        SELECT DISTINCT phrase AS search_id, unnest(regexp_extract_all(phrase, '[\pL\pN]+')) AS token
        FROM usable_rules WHERE kind IN ('objection', 'pain_point')
    )
    WHERE token NOT IN (FROM stop_words)
), tokens AS (
    SELECT id, lower(unnest(regexp_extract_all(concat(subject, ' ', description), '[\pL\pN]+'))) AS token
    FROM activities
)
SELECT search_id, id AS activity_id, count(*) AS hits
FROM tokens JOIN terms USING (token)
GROUP BY search_id, id, needed
HAVING count(DISTINCT token) = needed
