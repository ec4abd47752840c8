-- Per language and source, its distance from each other source and its ten most overused terms.
WITH docs AS (
    SELECT coalesce(doc_id::VARCHAR, 'text ' || text) AS document, coalesce(text, '') AS text,
           coalesce(lang, '') AS lang, coalesce(source, '') AS source
    FROM documents
), uses AS (
    SELECT document, lang, source,
           translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM docs)
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 10
), of_langs AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), rated AS (
    SELECT lang, source, term, q, coalesce(used, 0)::HUGEINT AS n,
           1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN of_langs USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS f
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN rated x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN rated y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM rated WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
