-- Mean sale-time product price per supplier over its sale rows, priced rows and distinct products.
SELECT f.supplier_key, s.supplier_name,
  CAST(SUM(CAST(f.product_price_num AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(f.product_price_num), 0) AS avg_product_price,
  COUNT(f.product_price_num) AS priced_rows, COUNT(DISTINCT f.product_key) AS product_count
FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key GROUP BY 1, 2
