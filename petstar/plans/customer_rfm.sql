-- Recency, frequency and money per customer, each scored 1-5 by equal-size groups (5 = best).
WITH b AS (
  SELECT customer_key, max(sale_dt) AS last_sale_dt,
    CAST(date_diff('day', max(sale_dt), (SELECT max(sale_dt) FROM fact_sales)) AS INTEGER) AS recency_days,
    count(DISTINCT sale_dt) AS frequency,
    CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS monetary
  FROM fact_sales GROUP BY customer_key)
SELECT customer_key, last_sale_dt, recency_days, frequency, monetary,
  CASE WHEN recency_days IS NOT NULL THEN CAST(ntile(5) OVER (PARTITION BY recency_days IS NULL ORDER BY recency_days DESC, customer_key) AS INTEGER) END AS r_score,
  CASE WHEN frequency IS NOT NULL THEN CAST(ntile(5) OVER (PARTITION BY frequency IS NULL ORDER BY frequency, customer_key) AS INTEGER) END AS f_score,
  CASE WHEN monetary IS NOT NULL THEN CAST(ntile(5) OVER (PARTITION BY monetary IS NULL ORDER BY monetary, customer_key) AS INTEGER) END AS m_score
FROM b
