SELECT nullif(trim(lower(json_extract_string(try_cast(raw_data AS JSON), '$.ADDITIONAL_INFO')), ' '), '') AS reason,
       currency_id, count(*) AS lost_deals, sum(opportunity)::DECIMAL(30, 4) AS lost_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY currency_id) AS deal_share
FROM deals WHERE stage_semantic_id = 'F' GROUP BY reason, currency_id
