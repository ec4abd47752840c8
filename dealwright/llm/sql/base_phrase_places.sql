-- The columns of license_scan that concern the three base phrases.
SELECT doc_id, len(w) AS n_words, len(places) AS n_base, list_min(places).start AS first_word,
       list_max(places).start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '') AS base_labels
FROM (
    SELECT doc_id, w, [
        p FOR p IN list_transform(list_zip(w, w[2:], w[3:]), lambda t, i: {'start': i - 1, 'label': CASE
            WHEN t[1] = 'cc' AND t[2] = 'by' THEN 'cc-by'
            WHEN t[1] = 'general' AND t[2] = 'public' AND t[3] = 'license' THEN 'gpl'
            WHEN t[1] = 'all' AND t[2] = 'rights' AND t[3] = 'reserved' THEN 'reserved'
        END}) IF p.label IS NOT NULL
    ] AS places
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS w
        FROM documents
    )
)
