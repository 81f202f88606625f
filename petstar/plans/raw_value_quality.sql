-- NULL, unparseable and parsed counts of each typed raw column, by the typed_raw_sales rules.
WITH t AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(customer_age, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS customer_age_int,
    CASE WHEN regexp_full_match(replace(product_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_price_num,
    TRY_CAST(NULLIF(regexp_extract(product_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_quantity_int,
    CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_dt,
    TRY_CAST(NULLIF(regexp_extract(sale_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS sale_quantity_int,
    CASE WHEN regexp_full_match(replace(sale_total_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(sale_total_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS sale_total_price_num,
    CASE WHEN regexp_full_match(replace(product_weight, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_weight, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_weight_num,
    CASE WHEN regexp_full_match(replace(product_rating, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_rating, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_rating_num,
    TRY_CAST(NULLIF(regexp_extract(product_reviews, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_reviews_int,
    CASE WHEN regexp_full_match(product_release_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_dt,
    CASE WHEN regexp_full_match(product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_dt
  FROM raw_mock_data)
SELECT 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS null_count, count(*) FILTER (WHERE customer_age IS NOT NULL AND customer_age_int IS NULL) AS bad_count, count(customer_age_int) AS good_count FROM t
UNION ALL
SELECT 'product_price' AS column_name, count(*) FILTER (WHERE product_price IS NULL) AS null_count, count(*) FILTER (WHERE product_price IS NOT NULL AND product_price_num IS NULL) AS bad_count, count(product_price_num) AS good_count FROM t
UNION ALL
SELECT 'product_quantity' AS column_name, count(*) FILTER (WHERE product_quantity IS NULL) AS null_count, count(*) FILTER (WHERE product_quantity IS NOT NULL AND product_quantity_int IS NULL) AS bad_count, count(product_quantity_int) AS good_count FROM t
UNION ALL
SELECT 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS null_count, count(*) FILTER (WHERE sale_date IS NOT NULL AND sale_dt IS NULL) AS bad_count, count(sale_dt) AS good_count FROM t
UNION ALL
SELECT 'sale_quantity' AS column_name, count(*) FILTER (WHERE sale_quantity IS NULL) AS null_count, count(*) FILTER (WHERE sale_quantity IS NOT NULL AND sale_quantity_int IS NULL) AS bad_count, count(sale_quantity_int) AS good_count FROM t
UNION ALL
SELECT 'sale_total_price' AS column_name, count(*) FILTER (WHERE sale_total_price IS NULL) AS null_count, count(*) FILTER (WHERE sale_total_price IS NOT NULL AND sale_total_price_num IS NULL) AS bad_count, count(sale_total_price_num) AS good_count FROM t
UNION ALL
SELECT 'product_weight' AS column_name, count(*) FILTER (WHERE product_weight IS NULL) AS null_count, count(*) FILTER (WHERE product_weight IS NOT NULL AND product_weight_num IS NULL) AS bad_count, count(product_weight_num) AS good_count FROM t
UNION ALL
SELECT 'product_rating' AS column_name, count(*) FILTER (WHERE product_rating IS NULL) AS null_count, count(*) FILTER (WHERE product_rating IS NOT NULL AND product_rating_num IS NULL) AS bad_count, count(product_rating_num) AS good_count FROM t
UNION ALL
SELECT 'product_reviews' AS column_name, count(*) FILTER (WHERE product_reviews IS NULL) AS null_count, count(*) FILTER (WHERE product_reviews IS NOT NULL AND product_reviews_int IS NULL) AS bad_count, count(product_reviews_int) AS good_count FROM t
UNION ALL
SELECT 'product_release_date' AS column_name, count(*) FILTER (WHERE product_release_date IS NULL) AS null_count, count(*) FILTER (WHERE product_release_date IS NOT NULL AND product_release_dt IS NULL) AS bad_count, count(product_release_dt) AS good_count FROM t
UNION ALL
SELECT 'product_expiry_date' AS column_name, count(*) FILTER (WHERE product_expiry_date IS NULL) AS null_count, count(*) FILTER (WHERE product_expiry_date IS NOT NULL AND product_expiry_dt IS NULL) AS bad_count, count(product_expiry_dt) AS good_count FROM t
