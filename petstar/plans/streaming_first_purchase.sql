-- Each customer's earliest sale date and the exact revenue of that day.
WITH firsts AS (SELECT customer_key, min(sale_dt) AS first_sale_dt FROM fact_sales WHERE sale_dt IS NOT NULL GROUP BY customer_key)
SELECT f.customer_key, f.first_sale_dt, CAST(sum(CAST(s.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS first_day_revenue
FROM firsts f JOIN fact_sales s ON s.customer_key = f.customer_key AND s.sale_dt = f.first_sale_dt
GROUP BY f.customer_key, f.first_sale_dt
