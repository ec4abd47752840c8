-- with: deal_keywords
SELECT * FROM deal_keywords
