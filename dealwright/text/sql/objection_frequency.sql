-- with: usable_rules
SELECT label, count(DISTINCT a.id) AS mentions, count(DISTINCT d.id) AS deals_count,
       count(DISTINCT d.id) FILTER (stage_semantic_id = 'S') AS won_deals,
       count(DISTINCT d.id) FILTER (stage_semantic_id = 'F') AS lost_deals,
       (round(10000 * won_deals / nullif(won_deals + lost_deals, 0)) / 100)::DECIMAL(5, 2) AS win_rate
FROM (SELECT DISTINCT kind, label FROM phrase_rules WHERE kind = 'objection' AND label IS NOT NULL)
LEFT JOIN usable_rules USING (kind, label)
LEFT JOIN (SELECT id, if(owner_type_id = 2, owner_id, NULL) AS deal_id, lower(description) AS text FROM activities) a
    ON contains(text, phrase)
LEFT JOIN deals d ON d.id = a.deal_id
GROUP BY label
