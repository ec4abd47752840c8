-- with: deal_activities usable_rules
-- The ten most frequent tokens of each deal.
SELECT deal_id, lower(word) AS keyword, count(*) AS occurrences,
       (row_number() OVER (PARTITION BY deal_id ORDER BY occurrences DESC, keyword))::INT AS keyword_rank
FROM (
    SELECT deal_id, unnest(regexp_extract_all(text, '[\pL\pN]+')) AS word
    FROM (SELECT deal_id, concat_ws(chr(10), subject, description, call_transcript) AS text FROM deal_activities)
)
WHERE regexp_matches(word, '\pL') AND lower(word) NOT IN (SELECT phrase FROM usable_rules WHERE kind = 'stop_word')
GROUP BY deal_id, keyword
QUALIFY keyword_rank <= 10
