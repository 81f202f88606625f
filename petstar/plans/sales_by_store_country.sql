-- Exact revenue, sale rows, stores and cities per store country.
SELECT s.country AS store_country, CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  COUNT(*) AS orders_count, COUNT(DISTINCT f.store_key) AS store_count, COUNT(DISTINCT s.city) AS city_count
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key GROUP BY 1
