-- Distinct customers per country over the whole customer dimension.
SELECT country, COUNT(DISTINCT customer_key) AS customer_count FROM dim_customer GROUP BY 1
