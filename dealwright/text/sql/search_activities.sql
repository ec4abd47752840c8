-- with: usable_rules
WITH stop_words AS (
    SELECT phrase FROM usable_rules WHERE kind = 'stop_word'
), terms AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS needed
    FROM (VALUES (1, 'договор'), (1, 'поставки'), (2, 'счёт'), (2, 'на'), (2, 'оплату'), (3, 'постав'), (3, 'договор'))
        AS searches(search_id, term)
    WHERE term NOT IN (FROM stop_words)
), tokens AS (
    SELECT id, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS place
    FROM (SELECT id, regexp_extract_all(concat(subject, ' ', description), '[\pL\pN]+') AS words FROM activities)
)
SELECT search_id, id AS activity_id, count(DISTINCT place) AS hits
FROM tokens JOIN terms ON if(search_id = 3, starts_with(token, term), token = term)
WHERE token NOT IN (FROM stop_words)
GROUP BY search_id, id, needed
HAVING count(DISTINCT term) = needed
