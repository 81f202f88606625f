-- Row counts of the given raw and star tables, and of the six marts: one mart row per
-- distinct grouping key of the sales fact (calendar month of the matched date for time).
SELECT 'raw_mock_data' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_mock_data
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'mart_product_sales', count(DISTINCT product_key) FROM fact_sales
UNION ALL SELECT 'mart_customer_sales', count(DISTINCT customer_key) FROM fact_sales
UNION ALL SELECT 'mart_time_sales', count(*) FROM (SELECT DISTINCT d.year, d.month FROM fact_sales f LEFT JOIN dim_date d USING (date_key))
UNION ALL SELECT 'mart_store_sales', count(DISTINCT store_key) FROM fact_sales
UNION ALL SELECT 'mart_supplier_sales', count(DISTINCT supplier_key) FROM fact_sales
UNION ALL SELECT 'mart_product_quality', count(DISTINCT product_key) FROM fact_sales
