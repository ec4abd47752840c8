-- Each page once, with its body as a JSON object if it is one.
SELECT * EXCLUDE (body), doc IS NULL OR json_exists(doc, '$.error') AS failed,
       entity IN ('companies', 'contacts', 'deals', 'activities') AS is_loaded,
       is_loaded OR entity IN ('leads', 'telephony') AS is_list
FROM (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM api_pages)
)
