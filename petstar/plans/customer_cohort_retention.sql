-- Customers by month of first purchase: how many buy in each later month, and for how much.
WITH dated AS (SELECT *, date_trunc('month', sale_dt) AS m FROM fact_sales WHERE sale_dt IS NOT NULL),
firsts AS (SELECT customer_key, min(m) AS c FROM dated GROUP BY customer_key),
sizes AS (SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, cohort_size,
  count(DISTINCT customer_key) AS active_customers, count(DISTINCT customer_key) / cohort_size AS retention,
  CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dated JOIN firsts USING (customer_key) JOIN sizes USING (c)
GROUP BY c, m, cohort_size
