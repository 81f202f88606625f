-- Five suppliers with the highest exact revenue, with the full dense supplier rank; ties by key.
SELECT supplier_rank, supplier_key, supplier_name, supplier_country, total_revenue, total_quantity_sold FROM (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS supplier_rank FROM (
    SELECT f.supplier_key, s.supplier_name, s.country AS supplier_country,
      CAST(SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
      CAST(SUM(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold
    FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key GROUP BY 1, 2, 3))
ORDER BY supplier_rank, supplier_key LIMIT 5
