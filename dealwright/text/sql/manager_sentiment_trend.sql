-- with: scored_activities
WITH months AS (
    SELECT responsible_id, date_trunc('month', created)::DATE AS month_start, count(*) AS scored_count,
           avg(sentiment) AS sentiment_score, avg((sentiment > 0)::INT) AS positive_ratio
    FROM scored_activities WHERE created IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.sentiment_score - b.sentiment_score AS score_change
FROM months m LEFT JOIN months b
    ON b.responsible_id IS NOT DISTINCT FROM m.responsible_id AND b.month_start + INTERVAL 1 MONTH = m.month_start
