-- Mean check per store over priced sale rows.
SELECT f.store_key, s.store_name,
  CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price_num), 0) AS avg_check,
  COUNT(f.sale_total_price_num) AS priced_rows, COUNT(*) AS orders_count
FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key GROUP BY 1, 2
