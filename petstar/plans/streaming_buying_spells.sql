-- Spells of buying: a customer's sale days, each at most 30 days after the one before.
WITH days AS (
  SELECT customer_key, sale_dt, count(*) AS n, sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS rev
  FROM fact_sales WHERE sale_dt IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN date_diff('day', lag(sale_dt) OVER w, sale_dt) <= 30 THEN 0 ELSE 1 END AS new_spell
  FROM days WINDOW w AS (PARTITION BY customer_key ORDER BY sale_dt)),
spells AS (SELECT *, sum(new_spell) OVER (PARTITION BY customer_key ORDER BY sale_dt) AS spell FROM starts)
SELECT customer_key, min(sale_dt) AS first_dt, max(sale_dt) AS last_dt, count(*) AS sale_days,
  CAST(sum(n) AS BIGINT) AS sales_count, CAST(sum(rev) AS DOUBLE) AS revenue
FROM spells GROUP BY customer_key, spell
