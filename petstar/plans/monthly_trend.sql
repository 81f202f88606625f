-- Per calendar month with dated sales: exact revenue, sale rows and mean quantity.
SELECT concat_ws('-', CAST(d.year AS VARCHAR), lpad(CAST(d.month AS VARCHAR), 2, '0')) AS period,
  CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
  CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS monthly_revenue,
  COUNT(*) AS orders_count, AVG(f.sale_quantity_int) AS avg_order_size
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month
