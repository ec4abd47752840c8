-- with: manager_ranking
SELECT (row_number() OVER (ORDER BY win_rate DESC NULLS FIRST, id))::INT AS place, * FROM manager_ranking
QUALIFY place <= 10
