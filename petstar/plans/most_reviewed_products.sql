-- Ten products with the most reviews, with the full dense reviews rank; ties by key.
SELECT reviews_rank, product_key, product_name, product_category, reviews_count FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY reviews_count DESC NULLS LAST) AS INTEGER) AS reviews_rank FROM (
    SELECT f.product_key, p.product_name, p.category AS product_category, MAX(p.product_reviews_int) AS reviews_count
    FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2, 3))
ORDER BY reviews_rank, product_key LIMIT 10
