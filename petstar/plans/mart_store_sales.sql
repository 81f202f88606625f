-- Per store: exact revenue, rows, mean check, its city's and country's revenue, dense store rank.
WITH g AS (
  SELECT f.store_key, s.store_name, s.city AS store_city, s.country AS store_country,
    SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev,
    COUNT(*) AS orders_count,
    COUNT(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev_n
  FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key
  GROUP BY 1, 2, 3, 4)
SELECT store_key, store_name, store_city, store_country, CAST(rev AS DOUBLE) AS total_revenue, orders_count,
  CAST(rev AS DOUBLE) / NULLIF(rev_n, 0) AS avg_check,
  CAST(SUM(rev) OVER (PARTITION BY store_city) AS DOUBLE) AS city_revenue,
  CAST(SUM(rev) OVER (PARTITION BY store_country) AS DOUBLE) AS country_revenue,
  CAST(dense_rank() OVER (ORDER BY CAST(rev AS DOUBLE) DESC NULLS LAST) AS INTEGER) AS store_rank
FROM g
