-- Exact revenue, quantity, sale rows and suppliers per supplier country.
SELECT s.country AS supplier_country, CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  CAST(SUM(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold, COUNT(*) AS orders_count,
  COUNT(DISTINCT f.supplier_key) AS supplier_count
FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key GROUP BY 1
