-- Revenue per product category and calendar month, with the category's share of the month.
WITH cells AS (
  SELECT p.category, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
    sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev, count(*) AS orders_count
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.category, d.year, d.month)
SELECT category, year, month, CAST(rev AS DOUBLE) AS revenue, orders_count,
  CAST(rev AS DOUBLE) / NULLIF(CAST(sum(rev) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS share_of_month
FROM cells
