-- Sale-time price against the catalog price, per matched product.
SELECT f.product_key,
  count(*) FILTER (WHERE f.product_price_num IS NOT NULL AND p.product_price_num IS NOT NULL AND NOT isnan(f.product_price_num) AND NOT isnan(p.product_price_num)) AS priced_sales,
  count(*) FILTER (WHERE NOT isnan(f.product_price_num) AND NOT isnan(p.product_price_num) AND abs(f.product_price_num - p.product_price_num) > 0.005) AS deviating_sales,
  avg(abs(f.product_price_num - p.product_price_num)) FILTER (WHERE NOT isnan(f.product_price_num) AND NOT isnan(p.product_price_num)) AS avg_abs_deviation,
  max(abs(f.product_price_num - p.product_price_num)) FILTER (WHERE NOT isnan(f.product_price_num) AND NOT isnan(p.product_price_num)) AS max_abs_deviation
FROM fact_sales f JOIN dim_product p USING (product_key)
GROUP BY f.product_key
