-- Per customer: exact spend, sale rows, mean sale value, customers of the same country and dense purchase rank.
WITH g AS (
  SELECT c.country AS customer_country, f.customer_key, c.first_name AS customer_first_name,
    c.last_name AS customer_last_name, c.email AS customer_email,
    SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev,
    COUNT(*) AS orders_count,
    COUNT(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev_n
  FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
  GROUP BY 1, 2, 3, 4, 5),
cc AS (SELECT country, COUNT(DISTINCT customer_key) AS n FROM dim_customer GROUP BY 1)
SELECT g.customer_country, customer_key, customer_first_name, customer_last_name, customer_email,
  CAST(rev AS DOUBLE) AS total_purchase_amount, orders_count,
  CAST(rev AS DOUBLE) / NULLIF(rev_n, 0) AS avg_order_value,
  cc.n AS country_customer_count,
  CAST(dense_rank() OVER (ORDER BY CAST(rev AS DOUBLE) DESC NULLS LAST) AS INTEGER) AS purchase_rank
FROM g LEFT JOIN cc ON g.customer_country = cc.country
