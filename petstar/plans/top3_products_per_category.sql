-- The three best-selling products of each category by quantity, then revenue, then key.
SELECT * FROM (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY sum(f.sale_quantity_int) DESC NULLS LAST,
      sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) DESC NULLS LAST, f.product_key) AS INTEGER) AS rank_in_category,
    f.product_key, p.product_name, CAST(sum(f.sale_quantity_int) AS BIGINT) AS total_quantity_sold,
    CAST(sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_product p USING (product_key)
  GROUP BY f.product_key, p.category, p.product_name)
WHERE rank_in_category <= 3
