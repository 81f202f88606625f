-- Every fact row with the product, customer, store, supplier and date attributes the marts use.
SELECT CAST(f.date_key AS BIGINT) AS date_key, f.supplier_key, f.store_key, f.customer_key, f.product_key,
  f.sale_key, f.seller_key, f.source_file, f.source_row_id, f.sale_dt, f.sale_quantity_int,
  f.sale_total_price_num, f.product_price_num,
  p.product_name, p.category AS product_category, p.product_rating_num, p.product_reviews_int,
  c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.email AS customer_email,
  c.country AS customer_country, s.store_name, s.city AS store_city, s.country AS store_country,
  su.supplier_name, su.country AS supplier_country,
  d.date, d.year, d.quarter, d.month, d.day, d.month_name
FROM fact_sales f
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_store s ON f.store_key = s.store_key
LEFT JOIN dim_supplier su ON f.supplier_key = su.supplier_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
