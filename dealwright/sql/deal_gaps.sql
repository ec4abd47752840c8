-- with: deal_activities
-- Each deal's longest gap between neighbouring activities.
SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) / 3.6e9 AS hours,
       floor(hours / 24)::INT AS longest_silence_days
FROM (
    SELECT deal_id, lag(created) OVER (PARTITION BY deal_id ORDER BY created) AS silence_start, created AS silence_end
    FROM deal_activities WHERE created IS NOT NULL
)
WHERE silence_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY hours DESC, silence_start) = 1
