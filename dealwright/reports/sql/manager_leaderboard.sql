-- with: manager_ranking
SELECT * FROM manager_ranking
