SELECT id, if(owner_type_id = 2, owner_id, NULL) AS deal_id,
       if(call_transcript != '', 'transcript', 'description') AS text_source,
       coalesce(nullif(call_transcript, ''), description) AS text
FROM activities WHERE description IS NOT NULL
