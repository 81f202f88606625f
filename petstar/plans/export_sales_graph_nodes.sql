-- Sales graph nodes: every dimension key with its display name, plus fact keys without a dimension row.
WITH named AS (
  SELECT 'customer' AS node_type, customer_key AS node_id, CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN concat_ws(' ', first_name, last_name) END AS name FROM dim_customer
  UNION ALL SELECT 'seller', seller_key, CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL THEN concat_ws(' ', first_name, last_name) END FROM dim_seller
  UNION ALL SELECT 'product', product_key, product_name FROM dim_product
  UNION ALL SELECT 'store', store_key, store_name FROM dim_store
  UNION ALL SELECT 'supplier', supplier_key, supplier_name FROM dim_supplier),
used AS (
  SELECT DISTINCT 'customer' AS node_type, customer_key AS node_id FROM fact_sales
  UNION SELECT DISTINCT 'seller', seller_key FROM fact_sales
  UNION SELECT DISTINCT 'product', product_key FROM fact_sales
  UNION SELECT DISTINCT 'store', store_key FROM fact_sales
  UNION SELECT DISTINCT 'supplier', supplier_key FROM fact_sales)
SELECT node_type, node_id, true AS in_dimension, name FROM named
UNION ALL
SELECT u.node_type, u.node_id, false, CAST(NULL AS VARCHAR) FROM used u
WHERE u.node_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM named n WHERE n.node_type = u.node_type AND n.node_id = u.node_id)
