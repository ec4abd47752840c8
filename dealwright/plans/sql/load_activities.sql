-- with: latest_records
SELECT r.id, try_cast(f['OWNER_TYPE_ID'].as_integer AS INT) AS owner_type_id, f['OWNER_ID'].as_integer AS owner_id,
       try_cast(f['TYPE_ID'].as_integer AS INT) AS type_id, f['PROVIDER_ID'].as_text AS provider_id,
       f['PROVIDER_TYPE_ID'].as_text AS provider_type_id, try_cast(f['DIRECTION'].as_integer AS INT) AS direction,
       f['SUBJECT'].as_text AS subject, f['DESCRIPTION'].as_text AS description,
       try_cast(f['DESCRIPTION_TYPE'].as_integer AS INT) AS description_type, f['CREATED'].as_time AS created,
       modified AS last_updated, f['START_TIME'].as_time AS start_time, f['END_TIME'].as_time AS end_time,
       f['DEADLINE'].as_time AS deadline, f['COMPLETED'].as_time AS completed,
       try_cast(f['STATUS'].as_integer AS INT) AS status, try_cast(f['PRIORITY'].as_integer AS INT) AS priority,
       if(f['PROVIDER_ID'].as_text = 'VOXIMPLANT', try_cast(f['RESULT_VALUE'].as_integer AS INT), NULL)
           AS call_duration,
       s.call_recording_url, s.call_transcript, f['RESPONSIBLE_ID'].as_parent AS responsible_id,
       f['AUTHOR_ID'].as_parent AS author_id, f['EDITOR_ID'].as_parent AS editor_id,
       if(s.id IS NULL, TIMESTAMP '2025-11-01', s.created_at) AS created_at
FROM latest_records r LEFT JOIN activities s ON s.id = r.id WHERE entity = 'activities'
UNION ALL BY NAME
SELECT * FROM activities WHERE id NOT IN (SELECT id FROM latest_records WHERE entity = 'activities')
