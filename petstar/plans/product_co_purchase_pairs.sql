-- Product pairs bought by at least five common customers, with support and lift.
WITH links AS (
  SELECT DISTINCT customer_key, product_key FROM fact_sales
  WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
), per_product AS (
  SELECT product_key, COUNT(*) AS customers FROM links GROUP BY 1
), total AS (
  SELECT COUNT(DISTINCT customer_key) AS all_customers FROM fact_sales
), pairs AS (
  SELECT x.product_key AS product_a, y.product_key AS product_b, COUNT(*) AS customers_both
  FROM links x JOIN links y ON x.customer_key = y.customer_key AND x.product_key < y.product_key
  GROUP BY 1, 2 HAVING COUNT(*) >= 5
)
SELECT p.product_a, p.product_b, p.customers_both,
  p.customers_both / t.all_customers AS support,
  p.customers_both * t.all_customers / (a.customers * b.customers) AS lift
FROM pairs p JOIN per_product a ON a.product_key = p.product_a
JOIN per_product b ON b.product_key = p.product_b CROSS JOIN total t
