-- Revenue per pair of customer country and store country.
SELECT c.country AS customer_country, s.country AS store_country,
  CAST(sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(*) AS orders_count,
  c.country = s.country AS is_domestic
FROM fact_sales f LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_store s USING (store_key)
GROUP BY c.country, s.country
