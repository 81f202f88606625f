-- Sales graph edges: distinct key pairs per edge type with exact revenue and row count.
SELECT 'bought' AS edge_type, customer_key AS src, product_key AS dst, CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS revenue, count(*) AS sales_count FROM fact_sales GROUP BY customer_key, product_key
UNION ALL SELECT 'sold', seller_key, customer_key, CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE), count(*) FROM fact_sales GROUP BY seller_key, customer_key
UNION ALL SELECT 'sold_at', product_key, store_key, CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE), count(*) FROM fact_sales GROUP BY product_key, store_key
UNION ALL SELECT 'supplied', supplier_key, product_key, CAST(sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE), count(*) FROM fact_sales GROUP BY supplier_key, product_key
