-- with: deal_replies
SELECT * FROM deal_replies
