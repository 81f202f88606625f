-- Per product: rating, reviews, volume, the global rating-quantity correlation, and three dense ranks.
WITH w AS (
  SELECT f.product_key, p.product_name, p.category AS product_category, p.product_rating_num, p.product_reviews_int, f.sale_quantity_int
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key),
c AS (
  SELECT CASE WHEN bool_or(isnan(product_rating_num)) THEN 'NaN'::DOUBLE
              WHEN COUNT(*) < 2 OR var_pop(product_rating_num) = 0 OR var_pop(sale_quantity_int) = 0 THEN NULL
              ELSE corr(product_rating_num, sale_quantity_int) END AS r
  FROM w WHERE product_rating_num IS NOT NULL AND sale_quantity_int IS NOT NULL),
g AS (
  SELECT product_key, product_name, product_category, CASE WHEN bool_or(isnan(product_rating_num)) THEN 'NaN'::DOUBLE ELSE CAST(AVG(TRY_CAST(product_rating_num AS DECIMAL(18,6))) AS DOUBLE) END AS avg_rating,
    MAX(product_reviews_int) AS reviews_count, CAST(SUM(sale_quantity_int) AS BIGINT) AS sales_volume
  FROM w GROUP BY 1, 2, 3)
SELECT product_key, product_name, product_category, avg_rating, reviews_count, sales_volume,
  (SELECT r FROM c) AS rating_sales_correlation,
  CAST(dense_rank() OVER (ORDER BY avg_rating DESC NULLS LAST) AS INTEGER) AS rating_rank_high,
  CAST(dense_rank() OVER (ORDER BY avg_rating ASC NULLS FIRST) AS INTEGER) AS rating_rank_low,
  CAST(dense_rank() OVER (ORDER BY reviews_count DESC NULLS LAST) AS INTEGER) AS reviews_rank
FROM g
