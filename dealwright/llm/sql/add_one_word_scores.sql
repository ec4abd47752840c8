-- The columns of language_model_scores that come from exact word counts.
WITH tokens AS MATERIALIZED (
    SELECT n, doc_id, held_out, unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (
        SELECT row_number() OVER () AS n, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, held_out, train_tokens
