-- with: deal_gaps
SELECT id AS deal_id, longest_silence_days, silence_start, silence_end
FROM deals LEFT JOIN deal_gaps ON deal_id = id
