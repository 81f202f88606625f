-- Five stores with the highest exact revenue, with the full dense store rank; ties by key.
SELECT store_rank, store_key, store_name, store_city, store_country, total_revenue, orders_count FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS store_rank FROM (
    SELECT f.store_key, s.store_name, s.city AS store_city, s.country AS store_country,
      CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue, COUNT(*) AS orders_count
    FROM fact_sales f LEFT JOIN dim_store s ON f.store_key = s.store_key GROUP BY 1, 2, 3, 4))
ORDER BY store_rank, store_key LIMIT 5
