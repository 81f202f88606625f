-- Revenue per sale day with the running total since the first day.
WITH d AS (
  SELECT sale_dt, sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS rev, count(*) AS orders_count
  FROM fact_sales WHERE sale_dt IS NOT NULL GROUP BY sale_dt)
SELECT sale_dt, CAST(rev AS DOUBLE) AS revenue,
  CAST(sum(rev) OVER (ORDER BY sale_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue,
  orders_count
FROM d
