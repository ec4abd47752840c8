SELECT year(date_create)::INT AS deal_year, count(*) AS deals_count, sum(opportunity)::DECIMAL(30, 4) AS total_revenue
FROM deals GROUP BY deal_year
