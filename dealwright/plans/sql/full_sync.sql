-- with: loaded_rows
SELECT t AS table_name,
       (SELECT count(id) FROM landed_records WHERE entity = t) AS records_processed,
       (SELECT count(*) FROM landed_records WHERE entity = t AND id IS NULL) AS records_failed,
       (SELECT count(*) FROM latest_records ANTI JOIN stored_rows USING (entity, id) WHERE entity = t)
           AS rows_inserted,
       (SELECT count(*) FROM latest_records SEMI JOIN stored_rows USING (entity, id) WHERE entity = t)
           AS rows_updated,
       (SELECT count(DISTINCT parent_id) FROM unknown_links WHERE parent_table = t) AS stubs_created,
       (SELECT count(*) FROM loaded_rows l WHERE l.table_name = t) AS rows_after
FROM unnest(['managers', 'companies', 'contacts', 'deals', 'activities']) AS names(t)
