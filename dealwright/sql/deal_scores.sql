-- with: scored_activities
-- The sentiment of every deal.
SELECT d.id AS deal_id, count(s.id) AS scored_count, avg(sentiment) AS sentiment_score,
       avg((sentiment > 0)::INT) AS positive_ratio
FROM deals d LEFT JOIN scored_activities s ON s.deal_id = d.id
GROUP BY d.id
