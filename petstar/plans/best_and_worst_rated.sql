-- Rated products (not NULL, not NaN) whose mean rating is the highest or the lowest.
WITH r AS (
  SELECT f.product_key, p.product_name, CASE WHEN bool_or(isnan(p.product_rating_num)) THEN 'NaN'::DOUBLE ELSE CAST(AVG(TRY_CAST(p.product_rating_num AS DECIMAL(18,6))) AS DOUBLE) END AS avg_rating
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2),
q AS (SELECT * FROM r WHERE avg_rating IS NOT NULL AND NOT isnan(avg_rating))
SELECT 'highest' AS "end", product_key, product_name, avg_rating FROM q WHERE avg_rating = (SELECT MAX(avg_rating) FROM q)
UNION ALL
SELECT 'lowest', product_key, product_name, avg_rating FROM q WHERE avg_rating = (SELECT MIN(avg_rating) FROM q)
