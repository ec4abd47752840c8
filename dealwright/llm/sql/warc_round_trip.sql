-- What each page's record says once it is read back.
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT *, nullif(max(page_id) FILTER (payload_bytes >= 1000) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest
        FROM pages
    )
)
