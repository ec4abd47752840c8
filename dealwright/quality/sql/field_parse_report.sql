-- with: landed_fields
WITH wanted AS (
    SELECT entity, form, unnest(string_split(names, ' ')) AS field_name
    FROM (VALUES
        ('companies', 'integer', 'ID ASSIGNED_BY_ID CREATED_BY_ID'),
        ('companies', 'time', 'DATE_CREATE DATE_MODIFY'),
        ('contacts', 'integer', 'ID COMPANY_ID ASSIGNED_BY_ID CREATED_BY_ID'),
        ('contacts', 'time', 'BIRTHDATE DATE_CREATE DATE_MODIFY'),
        ('deals', 'integer', 'ID CATEGORY_ID COMPANY_ID CONTACT_ID ASSIGNED_BY_ID CREATED_BY_ID MODIFY_BY_ID'),
        ('deals', 'amount', 'OPPORTUNITY TAX_VALUE'),
        ('deals', 'time', 'BEGINDATE CLOSEDATE DATE_CREATE DATE_MODIFY'),
        ('activities', 'code', 'OWNER_TYPE_ID TYPE_ID DIRECTION DESCRIPTION_TYPE STATUS PRIORITY RESULT_VALUE'),
        ('activities', 'integer', 'ID OWNER_ID RESPONSIBLE_ID AUTHOR_ID EDITOR_ID'),
        ('activities', 'time', 'CREATED LAST_UPDATED START_TIME END_TIME DEADLINE COMPLETED')
    ) AS lists(entity, form, names)
)
SELECT entity, field_name, replace(form, 'code', 'integer') AS value_form,
       count(*) FILTER (v.name IS NULL) AS absent_count,
       count(v.name) FILTER (raw IS NULL OR raw IN ('', 'null')) AS blank_count,
       CASE form WHEN 'integer' THEN count(as_integer) WHEN 'code' THEN count(try_cast(as_integer AS INT))
                 WHEN 'amount' THEN count(as_amount) ELSE count(as_time) END AS parsed_count,
       count(*) - absent_count - blank_count - parsed_count AS junk_count
FROM wanted JOIN landed_objects o USING (entity)
LEFT JOIN landed_fields v ON v.seq = o.seq AND v.name = field_name
GROUP BY entity, field_name, form
