-- One row per dim_customer key; every attribute from one raw row of the key: the first by the attributes.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY source_customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, customer_age_int NULLS FIRST, email NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, pet_type NULLS FIRST, pet_name NULLS FIRST, pet_breed NULLS FIRST) AS _rn
  FROM (
    SELECT sha256(concat_ws('||', coalesce(CAST(sale_customer_id AS VARCHAR), ''), coalesce(CAST(customer_first_name AS VARCHAR), ''), coalesce(CAST(customer_last_name AS VARCHAR), ''), coalesce(CAST(customer_email AS VARCHAR), ''), coalesce(CAST(customer_country AS VARCHAR), ''), coalesce(CAST(customer_postal_code AS VARCHAR), ''))) AS customer_key, trim(sale_customer_id, ' ') AS source_customer_id, trim(customer_first_name, ' ') AS first_name, trim(customer_last_name, ' ') AS last_name, TRY_CAST(NULLIF(regexp_extract(customer_age, '^ *([+-]?\d+)(?:\.\d*)? *$', 1), '') AS INTEGER) AS customer_age_int, trim(customer_email, ' ') AS email, trim(customer_country, ' ') AS country, trim(customer_postal_code, ' ') AS postal_code, trim(customer_pet_type, ' ') AS pet_type, trim(customer_pet_name, ' ') AS pet_name, trim(customer_pet_breed, ' ') AS pet_breed
    FROM raw_mock_data)) WHERE _rn = 1
