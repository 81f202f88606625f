-- Per product: exact revenue, quantity, sale rows, rating, reviews, category revenue and dense sales rank.
WITH g AS (
  SELECT f.product_key, p.product_name, p.category AS product_category,
    SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev,
    CAST(SUM(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold,
    COUNT(*) AS sales_count,
    CASE WHEN bool_or(isnan(p.product_rating_num)) THEN 'NaN'::DOUBLE ELSE CAST(AVG(TRY_CAST(p.product_rating_num AS DECIMAL(18,6))) AS DOUBLE) END AS avg_rating,
    MAX(p.product_reviews_int) AS reviews_count
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY 1, 2, 3)
SELECT product_key, product_name, product_category, CAST(rev AS DOUBLE) AS total_revenue,
  total_quantity_sold, sales_count, avg_rating, reviews_count,
  CAST(SUM(rev) OVER (PARTITION BY product_category) AS DOUBLE) AS category_revenue,
  CAST(dense_rank() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, CAST(rev AS DOUBLE) DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM g
