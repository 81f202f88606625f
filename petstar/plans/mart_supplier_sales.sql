-- Per supplier of the sale row: exact revenue, mean sale-time product price, quantity, country revenue, rank.
WITH g AS (
  SELECT f.supplier_key, s.supplier_name, s.country AS supplier_country,
    SUM(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS rev,
    SUM(CAST(f.product_price_num AS DECIMAL(18,2))) AS price_sum,
    COUNT(CAST(f.product_price_num AS DECIMAL(18,2))) AS price_n,
    CAST(SUM(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold
  FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key
  GROUP BY 1, 2, 3)
SELECT supplier_key, supplier_name, supplier_country, CAST(rev AS DOUBLE) AS total_revenue,
  CAST(price_sum AS DOUBLE) / NULLIF(price_n, 0) AS avg_product_price, total_quantity_sold,
  CAST(SUM(rev) OVER (PARTITION BY supplier_country) AS DOUBLE) AS supplier_country_revenue,
  CAST(dense_rank() OVER (ORDER BY CAST(rev AS DOUBLE) DESC NULLS LAST) AS INTEGER) AS supplier_rank
FROM g
