-- Every deal with the lead that its kept record names.
SELECT *, nullif(try_cast(trunc(try_cast(try_cast(raw_data AS JSON) ->> 'LEAD_ID' AS DOUBLE)) AS BIGINT), 0) AS lead_id
FROM deals
