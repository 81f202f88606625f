-- Exact revenue, sale rows and stores per store city, by city name alone.
SELECT s.city AS store_city, CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  COUNT(*) AS orders_count, COUNT(DISTINCT f.store_key) AS store_count
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key GROUP BY 1
