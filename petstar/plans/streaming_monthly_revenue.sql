-- Revenue and sale lines per calendar month of sale_dt over all dated sales.
SELECT CAST(year(sale_dt) AS INTEGER) AS year, CAST(month(sale_dt) AS INTEGER) AS month,
  CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS monthly_revenue, count(*) AS orders_count
FROM fact_sales WHERE sale_dt IS NOT NULL GROUP BY ALL
