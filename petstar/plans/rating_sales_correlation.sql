-- Pearson correlation of product rating with sale quantity over all sale rows with both values.
WITH w AS (
  SELECT p.product_rating_num AS x, f.sale_quantity_int AS y
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  WHERE p.product_rating_num IS NOT NULL AND f.sale_quantity_int IS NOT NULL)
SELECT COUNT(*) AS pair_count,
  CASE WHEN bool_or(isnan(x)) THEN 'NaN'::DOUBLE
       WHEN COUNT(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
       ELSE corr(x, y) END AS correlation
FROM w
