-- Mean rating and review count per product with sales.
SELECT f.product_key, p.product_name, p.category AS product_category,
  CASE WHEN bool_or(isnan(p.product_rating_num)) THEN 'NaN'::DOUBLE ELSE CAST(AVG(TRY_CAST(p.product_rating_num AS DECIMAL(18,6))) AS DOUBLE) END AS avg_rating, MAX(p.product_reviews_int) AS reviews_count
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2, 3
