-- Revenue rolled up from store to city to country to the grand total.
SELECT CASE GROUPING(s.country, s.city, f.store_key) WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total' END AS level,
  s.country, s.city, f.store_key,
  CAST(sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(*) AS orders_count
FROM fact_sales f LEFT JOIN dim_store s USING (store_key)
GROUP BY ROLLUP (s.country, s.city, f.store_key)
