-- Per seller of the fact: exact revenue, rows, distinct customers and dense revenue rank.
SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS seller_rank FROM (
  SELECT f.seller_key, s.first_name, s.last_name, s.country,
    CAST(sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
    count(*) AS orders_count, count(DISTINCT f.customer_key) AS customers_count
  FROM fact_sales f LEFT JOIN dim_seller s USING (seller_key)
  GROUP BY f.seller_key, s.first_name, s.last_name, s.country)
