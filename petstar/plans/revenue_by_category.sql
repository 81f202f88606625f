-- Exact revenue, quantity and sale rows per product category (NULL for unmatched or NULL category).
SELECT p.category AS product_category,
  CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  CAST(SUM(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold, COUNT(*) AS sales_count
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1
