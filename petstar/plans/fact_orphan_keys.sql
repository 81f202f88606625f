-- Per fact key column: NULL rows, rows whose key has no dimension row, and distinct such keys.
SELECT 'customer_key' AS key_column, count(*) FILTER (WHERE customer_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)) AS orphan_rows,
  count(DISTINCT customer_key) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)) AS orphan_keys FROM fact_sales
UNION ALL SELECT 'seller_key', count(*) FILTER (WHERE seller_key IS NULL),
  count(*) FILTER (WHERE seller_key IS NOT NULL AND seller_key NOT IN (SELECT seller_key FROM dim_seller)),
  count(DISTINCT seller_key) FILTER (WHERE seller_key NOT IN (SELECT seller_key FROM dim_seller)) FROM fact_sales
UNION ALL SELECT 'product_key', count(*) FILTER (WHERE product_key IS NULL),
  count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)),
  count(DISTINCT product_key) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product)) FROM fact_sales
UNION ALL SELECT 'store_key', count(*) FILTER (WHERE store_key IS NULL),
  count(*) FILTER (WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM dim_store)),
  count(DISTINCT store_key) FILTER (WHERE store_key NOT IN (SELECT store_key FROM dim_store)) FROM fact_sales
UNION ALL SELECT 'supplier_key', count(*) FILTER (WHERE supplier_key IS NULL),
  count(*) FILTER (WHERE supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT supplier_key FROM dim_supplier)),
  count(DISTINCT supplier_key) FILTER (WHERE supplier_key NOT IN (SELECT supplier_key FROM dim_supplier)) FROM fact_sales
UNION ALL SELECT 'date_key', count(*) FILTER (WHERE date_key IS NULL),
  count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)),
  count(DISTINCT date_key) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_sales
