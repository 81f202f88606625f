-- Each month's revenue against the calendar month before and the same month a year before.
WITH m AS (
  SELECT d.year, d.month, d.year * 12 + d.month - 1 AS idx,
    SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month)
SELECT concat_ws('-', CAST(m.year AS VARCHAR), lpad(CAST(m.month AS VARCHAR), 2, '0')) AS period,
  CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
  CAST(m.rev AS DOUBLE) AS monthly_revenue,
  CAST(pm.rev AS DOUBLE) AS prev_month_revenue,
  CAST(m.rev - pm.rev AS DOUBLE) AS change_vs_prev_month,
  100.0 * CAST(m.rev - pm.rev AS DOUBLE) / NULLIF(CAST(pm.rev AS DOUBLE), 0) AS pct_vs_prev_month,
  CAST(py.rev AS DOUBLE) AS prev_year_revenue,
  CAST(m.rev - py.rev AS DOUBLE) AS change_vs_prev_year,
  100.0 * CAST(m.rev - py.rev AS DOUBLE) / NULLIF(CAST(py.rev AS DOUBLE), 0) AS pct_vs_prev_year
FROM m LEFT JOIN m pm ON pm.idx = m.idx - 1 LEFT JOIN m py ON py.idx = m.idx - 12
