-- Per store and month: revenue and the running total within the year.
WITH m AS (
  SELECT f.store_key, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
    sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY f.store_key, d.year, d.month)
SELECT store_key, year, month, CAST(rev AS DOUBLE) AS revenue,
  CAST(sum(rev) OVER (PARTITION BY store_key, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_revenue
FROM m
