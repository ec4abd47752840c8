-- with: deal_scores
SELECT * FROM deal_scores
