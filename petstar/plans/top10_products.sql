-- Ten best-selling products by quantity then revenue, with the full dense sales rank; ties by key.
SELECT sales_rank, product_key, product_name, product_category, total_quantity_sold, total_revenue FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, total_revenue DESC NULLS LAST) AS INTEGER) AS sales_rank FROM (
    SELECT f.product_key, p.product_name, p.category AS product_category,
      CAST(SUM(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold,
      CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2, 3))
ORDER BY sales_rank, product_key LIMIT 10
