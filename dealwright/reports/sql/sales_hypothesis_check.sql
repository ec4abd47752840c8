-- with: measured_deals
WITH bands AS (
    SELECT *, unnest(['below', 'within', 'above']) AS band
    FROM (VALUES ('calls', 8, 12), ('meetings', 2, 3), ('cycle_days', 14, 21)) AS ideal(hypothesis, low, high)
), measures AS (
    SELECT stage_semantic_id = 'S' AS won, unnest(['calls', 'meetings', 'cycle_days']) AS name,
           unnest([calls_count, meetings_count, days_to_close]) AS value
    FROM measured_deals WHERE stage_semantic_id IN ('S', 'F')
), counts AS (
    SELECT hypothesis, band, count(value) AS closed_deals, count(value) FILTER (won) AS won_deals
    FROM bands LEFT JOIN measures ON name = hypothesis
        AND band = CASE WHEN value < low THEN 'below' WHEN value > high THEN 'above' ELSE 'within' END
    GROUP BY ALL
)
SELECT *, 100 * won_deals / nullif(closed_deals, 0) AS win_rate,
       win_rate * sum(closed_deals) OVER same / nullif(100 * sum(won_deals) OVER same, 0) AS lift
FROM counts WINDOW same AS (PARTITION BY hypothesis)
