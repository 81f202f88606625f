-- Natural keys whose raw rows give two or more distinct cleaned versions of the dimension row
-- (versions are the distinct attribute tuples, NULL equal to NULL).
SELECT 'customer' AS entity, customer_key AS entity_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT *, count(*) AS n FROM (
  SELECT sha256(concat_ws('||', coalesce(CAST(sale_customer_id AS VARCHAR), ''), coalesce(CAST(customer_first_name AS VARCHAR), ''), coalesce(CAST(customer_last_name AS VARCHAR), ''), coalesce(CAST(customer_email AS VARCHAR), ''), coalesce(CAST(customer_country AS VARCHAR), ''), coalesce(CAST(customer_postal_code AS VARCHAR), ''))) AS customer_key, trim(sale_customer_id, ' ') AS source_customer_id, trim(customer_first_name, ' ') AS first_name, trim(customer_last_name, ' ') AS last_name, TRY_CAST(NULLIF(regexp_extract(customer_age, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS customer_age_int, trim(customer_email, ' ') AS email, trim(customer_country, ' ') AS country, trim(customer_postal_code, ' ') AS postal_code, trim(customer_pet_type, ' ') AS pet_type, trim(customer_pet_name, ' ') AS pet_name, trim(customer_pet_breed, ' ') AS pet_breed
  FROM raw_mock_data) GROUP BY ALL)
GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'seller' AS entity, seller_key AS entity_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT *, count(*) AS n FROM (
  SELECT sha256(concat_ws('||', coalesce(CAST(sale_seller_id AS VARCHAR), ''), coalesce(CAST(seller_first_name AS VARCHAR), ''), coalesce(CAST(seller_last_name AS VARCHAR), ''), coalesce(CAST(seller_email AS VARCHAR), ''), coalesce(CAST(seller_country AS VARCHAR), ''), coalesce(CAST(seller_postal_code AS VARCHAR), ''))) AS seller_key, trim(sale_seller_id, ' ') AS source_seller_id, trim(seller_first_name, ' ') AS first_name, trim(seller_last_name, ' ') AS last_name, trim(seller_email, ' ') AS email, trim(seller_country, ' ') AS country, trim(seller_postal_code, ' ') AS postal_code
  FROM raw_mock_data) GROUP BY ALL)
GROUP BY seller_key HAVING count(*) > 1
UNION ALL
SELECT 'product' AS entity, product_key AS entity_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT *, count(*) AS n FROM (
  SELECT sha256(concat_ws('||', coalesce(CAST(sale_product_id AS VARCHAR), ''), coalesce(CAST(product_name AS VARCHAR), ''), coalesce(CAST(product_category AS VARCHAR), ''), coalesce(CAST(product_brand AS VARCHAR), ''), coalesce(CAST(product_material AS VARCHAR), ''), coalesce(CAST(product_size AS VARCHAR), ''), coalesce(CAST(product_color AS VARCHAR), ''), coalesce(CAST(supplier_name AS VARCHAR), ''))) AS product_key, sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), ''), coalesce(CAST(supplier_email AS VARCHAR), ''), coalesce(CAST(supplier_phone AS VARCHAR), ''), coalesce(CAST(supplier_city AS VARCHAR), ''), coalesce(CAST(supplier_country AS VARCHAR), ''))) AS supplier_key, trim(sale_product_id, ' ') AS source_product_id, trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category, CASE WHEN regexp_full_match(replace(product_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_price_num, TRY_CAST(NULLIF(regexp_extract(product_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_quantity_int, trim(pet_category, ' ') AS pet_category, CASE WHEN regexp_full_match(replace(product_weight, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_weight, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_weight_num, trim(product_color, ' ') AS color, trim(product_size, ' ') AS size, trim(product_brand, ' ') AS brand, trim(product_material, ' ') AS material, trim(product_description, ' ') AS description, CASE WHEN regexp_full_match(replace(product_rating, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_rating, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_rating_num, TRY_CAST(NULLIF(regexp_extract(product_reviews, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_reviews_int, CASE WHEN regexp_full_match(product_release_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_dt, CASE WHEN regexp_full_match(product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_dt
  FROM raw_mock_data) GROUP BY ALL)
GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'store' AS entity, store_key AS entity_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT *, count(*) AS n FROM (
  SELECT sha256(concat_ws('||', coalesce(CAST(store_name AS VARCHAR), ''), coalesce(CAST(store_location AS VARCHAR), ''), coalesce(CAST(store_city AS VARCHAR), ''), coalesce(CAST(store_state AS VARCHAR), ''), coalesce(CAST(store_country AS VARCHAR), ''))) AS store_key, trim(store_name, ' ') AS store_name, trim(store_location, ' ') AS location, trim(store_city, ' ') AS city, trim(store_state, ' ') AS state, trim(store_country, ' ') AS country, trim(store_phone, ' ') AS phone, trim(store_email, ' ') AS email
  FROM raw_mock_data) GROUP BY ALL)
GROUP BY store_key HAVING count(*) > 1
UNION ALL
SELECT 'supplier' AS entity, supplier_key AS entity_key, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT *, count(*) AS n FROM (
  SELECT sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), ''), coalesce(CAST(supplier_email AS VARCHAR), ''), coalesce(CAST(supplier_phone AS VARCHAR), ''), coalesce(CAST(supplier_city AS VARCHAR), ''), coalesce(CAST(supplier_country AS VARCHAR), ''))) AS supplier_key, trim(supplier_name, ' ') AS supplier_name, trim(supplier_contact, ' ') AS contact, trim(supplier_email, ' ') AS email, trim(supplier_phone, ' ') AS phone, trim(supplier_address, ' ') AS address, trim(supplier_city, ' ') AS city, trim(supplier_country, ' ') AS country
  FROM raw_mock_data) GROUP BY ALL)
GROUP BY supplier_key HAVING count(*) > 1
