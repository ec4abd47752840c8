-- with: landed_records
-- Every foreign key of a keyed record of the four loaded entities.
SELECT r.page_id, r.record_position, r.entity, r.id, r.modified_utc, v.name, v.as_parent AS parent_id,
       CASE v.name WHEN 'COMPANY_ID' THEN 'companies' WHEN 'CONTACT_ID' THEN 'contacts' ELSE 'managers' END
           AS parent_table,
       CASE parent_table WHEN 'companies' THEN 'Company ' WHEN 'contacts' THEN 'Contact ' ELSE 'User ' END
           || parent_id AS label
FROM landed_records r JOIN landed_fields v USING (seq)
WHERE r.id IS NOT NULL AND v.as_parent IS NOT NULL AND (
       (entity IN ('companies', 'contacts', 'deals') AND v.name IN ('ASSIGNED_BY_ID', 'CREATED_BY_ID'))
    OR (entity IN ('contacts', 'deals') AND v.name = 'COMPANY_ID')
    OR (entity = 'deals' AND v.name IN ('CONTACT_ID', 'MODIFY_BY_ID'))
    OR (entity = 'activities' AND v.name IN ('RESPONSIBLE_ID', 'AUTHOR_ID', 'EDITOR_ID')))
