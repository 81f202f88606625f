-- Mean quantity per sale row and the number of rows with a quantity, per calendar month.
SELECT concat_ws('-', CAST(d.year AS VARCHAR), lpad(CAST(d.month AS VARCHAR), 2, '0')) AS period,
  CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
  AVG(f.sale_quantity_int) AS avg_order_size, COUNT(f.sale_quantity_int) AS quantity_rows
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month
