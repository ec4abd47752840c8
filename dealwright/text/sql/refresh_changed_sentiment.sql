-- with: latest_records usable_rules
WITH landed AS (
    SELECT id, f['OWNER_TYPE_ID'].as_integer AS owner_type_id, f['OWNER_ID'].as_integer AS owner_id,
           f['TYPE_ID'].as_integer AS type_id, f['DESCRIPTION'].as_text AS description
    FROM latest_records WHERE entity = 'activities'
), heard AS (
    SELECT recording_url, last(transcript ORDER BY responded_at, response_id) AS transcript
    FROM speech_responses WHERE http_status = 200 AND transcript IS NOT NULL GROUP BY recording_url
), texts AS (
    SELECT n.id, d.id AS deal_id,
           if(o.description IS NULL, NULL, coalesce(nullif(o.call_transcript, ''), o.description)) AS old_text,
           coalesce(o.call_transcript, if(n.type_id = 2, transcript, NULL)) AS spoken,
           if(n.description IS NULL, NULL, coalesce(nullif(spoken, ''), n.description)) AS new_text
    FROM (
        FROM landed
        UNION ALL SELECT id, owner_type_id, owner_id, type_id, description FROM activities ANTI JOIN landed USING (id)
    ) n
    LEFT JOIN activities o ON o.id = n.id
    LEFT JOIN heard ON recording_url = o.call_recording_url
    LEFT JOIN deals d ON d.id = if(n.owner_type_id = 2, n.owner_id, NULL)
)
SELECT *, if(deal_id IS NULL, NULL, avg(sentiment) OVER (PARTITION BY deal_id)) AS deal_sentiment_score
FROM (
    SELECT id,
           CASE WHEN old_text IS NULL THEN 'new' WHEN new_text IS NULL THEN 'cleared'
                WHEN old_text = new_text THEN 'kept' ELSE 'changed' END AS state,
           if(new_text IS NULL, NULL, coalesce(avg(CASE label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END), 0))
               AS sentiment,
           deal_id
    FROM (SELECT *, lower(new_text) AS lowered FROM texts)
    LEFT JOIN (FROM usable_rules WHERE kind = 'sentiment') ON contains(lowered, phrase)
    WHERE old_text IS NOT NULL OR new_text IS NOT NULL
    GROUP BY id, deal_id, old_text, new_text
)
