-- Ten customers with the largest exact spend, with the full dense purchase rank; ties by key.
SELECT purchase_rank, customer_key, customer_first_name, customer_last_name, customer_email, customer_country,
  total_purchase_amount, orders_count FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_purchase_amount DESC NULLS LAST) AS INTEGER) AS purchase_rank FROM (
    SELECT f.customer_key, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
      c.email AS customer_email, c.country AS customer_country,
      CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_purchase_amount, COUNT(*) AS orders_count
    FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3, 4, 5))
ORDER BY purchase_rank, customer_key LIMIT 10
