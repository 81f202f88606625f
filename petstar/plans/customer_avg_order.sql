-- Per customer with sales: exact spend, sale rows and mean value per priced sale row.
SELECT f.customer_key, c.first_name, c.last_name,
  CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_purchase_amount,
  COUNT(*) AS orders_count,
  CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(f.sale_total_price_num), 0) AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3
