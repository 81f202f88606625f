-- Exact number of different customers per place and period.
WITH sales AS (
  SELECT customer_key, store_key, country, city, year(sale_dt) AS y, month(sale_dt) AS m
  FROM fact_sales LEFT JOIN (SELECT store_key, country, city FROM dim_store) USING (store_key)),
places AS (
  SELECT 'store' AS place_level, country, city, store_key, customer_key, y, m FROM sales
  UNION ALL SELECT 'city', country, city, NULL, customer_key, y, m FROM sales
  UNION ALL SELECT 'country', country, NULL, NULL, customer_key, y, m FROM sales
  UNION ALL SELECT 'total', NULL, NULL, NULL, customer_key, y, m FROM sales),
periods AS (
  SELECT * EXCLUDE (y, m), 'all' AS period_level, NULL AS year, NULL AS month FROM places
  UNION ALL SELECT * EXCLUDE (y, m), 'year', y, NULL FROM places WHERE y IS NOT NULL
  UNION ALL SELECT * EXCLUDE (y, m), 'month', y, m FROM places WHERE y IS NOT NULL)
SELECT place_level, country, city, store_key, period_level, year, month, count(DISTINCT customer_key) AS customers
FROM periods GROUP BY ALL
