-- The distinct phrase rules, in lower case.
SELECT DISTINCT kind, label, lower(phrase) AS phrase FROM phrase_rules
WHERE phrase != '' AND (label IS NOT NULL OR kind = 'stop_word')
