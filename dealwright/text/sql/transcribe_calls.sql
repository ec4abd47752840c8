SELECT *, CASE WHEN call_transcript IS NOT NULL THEN 'transcribed' WHEN replies > 0 THEN 'failed' ELSE 'pending' END
              AS outcome
FROM (
    SELECT id, call_recording_url, count(DISTINCT response_id) AS replies,
           last(transcript ORDER BY responded_at, response_id) FILTER (http_status = 200 AND transcript IS NOT NULL)
               AS call_transcript
    FROM activities a LEFT JOIN speech_responses ON recording_url = call_recording_url
    WHERE type_id = 2 AND call_recording_url IS NOT NULL AND a.call_transcript IS NULL
    GROUP BY id, call_recording_url
)
