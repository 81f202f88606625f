-- Spans of days over which a product sold at one price.
WITH counted AS (
  SELECT product_key, sale_dt, product_price_num AS price, count(*) AS n FROM fact_sales
  WHERE sale_dt IS NOT NULL AND product_price_num IS NOT NULL AND NOT isnan(product_price_num) GROUP BY ALL),
daily AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY product_key, sale_dt ORDER BY n DESC, price) = 1),
changes AS (
  SELECT * FROM daily
  QUALIFY lag(price) OVER (PARTITION BY product_key ORDER BY sale_dt) IS DISTINCT FROM price)
SELECT product_key, price, CAST(sale_dt AS DATE) AS valid_from,
  CAST(lead(sale_dt) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(sale_dt) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY product_key ORDER BY sale_dt)
