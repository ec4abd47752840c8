SELECT id, call_recording_url FROM activities
WHERE type_id = 2 AND call_recording_url IS NOT NULL AND call_transcript IS NULL
