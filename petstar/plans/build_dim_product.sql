-- One row per dim_product key; every attribute from one raw row of the key: the first by the attributes.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY supplier_key NULLS FIRST, source_product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, product_price_num NULLS FIRST, product_quantity_int NULLS FIRST, pet_category NULLS FIRST, product_weight_num NULLS FIRST, color NULLS FIRST, size NULLS FIRST, brand NULLS FIRST, material NULLS FIRST, description NULLS FIRST, product_rating_num NULLS FIRST, product_reviews_int NULLS FIRST, product_release_dt NULLS FIRST, product_expiry_dt NULLS FIRST) AS _rn
  FROM (
    SELECT sha256(concat_ws('||', coalesce(CAST(sale_product_id AS VARCHAR), ''), coalesce(CAST(product_name AS VARCHAR), ''), coalesce(CAST(product_category AS VARCHAR), ''), coalesce(CAST(product_brand AS VARCHAR), ''), coalesce(CAST(product_material AS VARCHAR), ''), coalesce(CAST(product_size AS VARCHAR), ''), coalesce(CAST(product_color AS VARCHAR), ''), coalesce(CAST(supplier_name AS VARCHAR), ''))) AS product_key, sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), ''), coalesce(CAST(supplier_email AS VARCHAR), ''), coalesce(CAST(supplier_phone AS VARCHAR), ''), coalesce(CAST(supplier_city AS VARCHAR), ''), coalesce(CAST(supplier_country AS VARCHAR), ''))) AS supplier_key, trim(sale_product_id, ' ') AS source_product_id, trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category, CASE WHEN regexp_full_match(replace(product_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_price_num, TRY_CAST(NULLIF(regexp_extract(product_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_quantity_int, trim(pet_category, ' ') AS pet_category, CASE WHEN regexp_full_match(replace(product_weight, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_weight, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_weight_num, trim(product_color, ' ') AS color, trim(product_size, ' ') AS size, trim(product_brand, ' ') AS brand, trim(product_material, ' ') AS material, trim(product_description, ' ') AS description, CASE WHEN regexp_full_match(replace(product_rating, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_rating, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_rating_num, TRY_CAST(NULLIF(regexp_extract(product_reviews, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_reviews_int, CASE WHEN regexp_full_match(product_release_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_dt, CASE WHEN regexp_full_match(product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_dt
    FROM raw_mock_data)) WHERE _rn = 1
