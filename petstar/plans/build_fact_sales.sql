-- One fact row per raw row with keys, lineage, parsed date and amounts.
SELECT
  sha256(concat_ws('||', coalesce(CAST(raw_file AS VARCHAR), ''), coalesce(CAST(id AS VARCHAR), ''), coalesce(CAST(sale_date AS VARCHAR), ''), coalesce(CAST(sale_customer_id AS VARCHAR), ''), coalesce(CAST(sale_product_id AS VARCHAR), ''), coalesce(CAST(sale_total_price AS VARCHAR), ''))) AS sale_key,
  sha256(concat_ws('||', coalesce(CAST(sale_customer_id AS VARCHAR), ''), coalesce(CAST(customer_first_name AS VARCHAR), ''), coalesce(CAST(customer_last_name AS VARCHAR), ''), coalesce(CAST(customer_email AS VARCHAR), ''), coalesce(CAST(customer_country AS VARCHAR), ''), coalesce(CAST(customer_postal_code AS VARCHAR), ''))) AS customer_key,
  sha256(concat_ws('||', coalesce(CAST(sale_seller_id AS VARCHAR), ''), coalesce(CAST(seller_first_name AS VARCHAR), ''), coalesce(CAST(seller_last_name AS VARCHAR), ''), coalesce(CAST(seller_email AS VARCHAR), ''), coalesce(CAST(seller_country AS VARCHAR), ''), coalesce(CAST(seller_postal_code AS VARCHAR), ''))) AS seller_key,
  sha256(concat_ws('||', coalesce(CAST(sale_product_id AS VARCHAR), ''), coalesce(CAST(product_name AS VARCHAR), ''), coalesce(CAST(product_category AS VARCHAR), ''), coalesce(CAST(product_brand AS VARCHAR), ''), coalesce(CAST(product_material AS VARCHAR), ''), coalesce(CAST(product_size AS VARCHAR), ''), coalesce(CAST(product_color AS VARCHAR), ''), coalesce(CAST(supplier_name AS VARCHAR), ''))) AS product_key,
  sha256(concat_ws('||', coalesce(CAST(store_name AS VARCHAR), ''), coalesce(CAST(store_location AS VARCHAR), ''), coalesce(CAST(store_city AS VARCHAR), ''), coalesce(CAST(store_state AS VARCHAR), ''), coalesce(CAST(store_country AS VARCHAR), ''))) AS store_key,
  sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), ''), coalesce(CAST(supplier_email AS VARCHAR), ''), coalesce(CAST(supplier_phone AS VARCHAR), ''), coalesce(CAST(supplier_city AS VARCHAR), ''), coalesce(CAST(supplier_country AS VARCHAR), ''))) AS supplier_key,
  CAST(year(CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) * 10000 + month(CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) * 100 + day(CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS date_key,
  raw_file AS source_file,
  id AS source_row_id,
  CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_dt,
  TRY_CAST(NULLIF(regexp_extract(sale_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS sale_quantity_int,
  CASE WHEN regexp_full_match(replace(sale_total_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(sale_total_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS sale_total_price_num,
  CASE WHEN regexp_full_match(replace(product_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_price_num
FROM raw_mock_data
