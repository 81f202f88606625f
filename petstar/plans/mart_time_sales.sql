-- Per calendar month of the matched sale date (plus one undated row): revenue, the year's revenue, rows, mean quantity.
WITH g AS (
  SELECT d.year, d.month,
    SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev,
    COUNT(*) AS orders_count,
    AVG(f.sale_quantity_int) AS avg_order_size
  FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY 1, 2)
SELECT concat_ws('-', CAST(year AS VARCHAR), lpad(CAST(month AS VARCHAR), 2, '0')) AS period,
  CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CAST(rev AS DOUBLE) AS monthly_revenue,
  CAST(SUM(rev) OVER (PARTITION BY year) AS DOUBLE) AS yearly_revenue,
  orders_count, avg_order_size
FROM g
