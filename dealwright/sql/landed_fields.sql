-- with: landed_objects
-- Every field of every record, read in each of the value forms.
SELECT seq, name, raw, nullif(raw, '') AS as_text,
       CASE WHEN is_number THEN try_cast(trunc(try_cast(trim(raw) AS DECIMAL(38, 10))) AS BIGINT) END AS as_integer,
       nullif(as_integer, 0) AS as_parent,
       CASE WHEN is_number THEN try_cast(trim(raw) AS DECIMAL(20, 4)) END AS as_amount,
       try_cast(parts.day || ' ' || coalesce(nullif(parts.clock, ''), '00:00')
                || coalesce(nullif(parts.seconds, ''), ':00') AS TIMESTAMP) AS as_time,
       as_time - to_minutes(coalesce(try_cast(parts.sign || parts.hours AS INT) * 60
                                     + try_cast(parts.sign || parts.minutes AS INT), 0)) AS as_instant,
       coalesce(upper(raw) IN ('Y', 'YES', 'TRUE', '1')
                OR (json_type(value) != 'VARCHAR' AND try_cast(raw AS DOUBLE) != 0), false) AS as_flag,
       json_extract_string(value, '$[0].VALUE') AS as_first
FROM (
    SELECT seq, name, json_extract(record, name) AS value, json_extract_string(record, name) AS raw,
           regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
           regexp_extract(raw, '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
                          ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']) AS parts
    FROM (SELECT seq, record, unnest(json_keys(record)) AS name FROM landed_objects)
)
