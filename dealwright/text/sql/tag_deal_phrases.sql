-- with: deal_tags
SELECT * FROM deal_tags
