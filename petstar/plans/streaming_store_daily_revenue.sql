-- Revenue and sale lines per store and sale day over all dated sales.
SELECT store_key, sale_dt, CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(*) AS sales_count
FROM fact_sales WHERE sale_dt IS NOT NULL GROUP BY ALL
