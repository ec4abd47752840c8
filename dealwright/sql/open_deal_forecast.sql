-- with: measured_deals
-- The forecast of each open deal from the closed deals with its profile.
SELECT deal_id,
       count(*) FILTER (stage_semantic_id IN ('S', 'F')) OVER profile AS similar_deals,
       (count(*) FILTER (stage_semantic_id = 'S') OVER profile + 1) / (similar_deals + 2) AS win_probability,
       1 - win_probability AS risk_score,
       date_create::DATE + (
           SELECT quantile_disc(days_to_close, 0.5) FROM measured_deals
           WHERE stage_semantic_id = 'S' AND days_to_close >= 0
       ) AS predicted_close_date
FROM measured_deals
WINDOW profile AS (PARTITION BY touches_count >= 5, calls_count > 0, meetings_count > 0)
QUALIFY stage_semantic_id = 'P'
