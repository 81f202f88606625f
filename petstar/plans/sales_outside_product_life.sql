-- Sales dated before the product's release or after its expiry.
SELECT f.sale_key, f.product_key, f.sale_dt, p.product_release_dt, p.product_expiry_dt,
  CASE WHEN f.sale_dt < p.product_release_dt THEN 'before_release' ELSE 'after_expiry' END AS problem
FROM fact_sales f JOIN dim_product p USING (product_key)
WHERE f.sale_dt IS NOT NULL AND (f.sale_dt < p.product_release_dt OR f.sale_dt > p.product_expiry_dt)
