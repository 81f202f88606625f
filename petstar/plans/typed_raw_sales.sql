-- Typed columns of every raw row: tolerant integer, decimal-comma double and M/d/yyyy date parsing.
SELECT raw_file, id,
  TRY_CAST(NULLIF(regexp_extract(customer_age, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS customer_age_int,
  TRY_CAST(NULLIF(regexp_extract(product_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_quantity_int,
  TRY_CAST(NULLIF(regexp_extract(sale_quantity, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS sale_quantity_int,
  TRY_CAST(NULLIF(regexp_extract(product_reviews, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS product_reviews_int,
  CASE WHEN regexp_full_match(replace(product_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_price_num,
  CASE WHEN regexp_full_match(replace(sale_total_price, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(sale_total_price, ',', '.'), ' \t\n\r') AS DOUBLE) END AS sale_total_price_num,
  CASE WHEN regexp_full_match(replace(product_weight, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_weight, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_weight_num,
  CASE WHEN regexp_full_match(replace(product_rating, ',', '.'), '\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]))\s*') THEN TRY_CAST(trim(replace(product_rating, ',', '.'), ' \t\n\r') AS DOUBLE) END AS product_rating_num,
  CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_dt,
  CASE WHEN regexp_full_match(product_release_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_dt,
  CASE WHEN regexp_full_match(product_expiry_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_dt
FROM raw_mock_data
