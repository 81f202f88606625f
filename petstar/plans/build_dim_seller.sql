-- One row per dim_seller key; every attribute from one raw row of the key: the first by the attributes.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_key ORDER BY source_seller_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST) AS _rn
  FROM (
    SELECT sha256(concat_ws('||', coalesce(CAST(sale_seller_id AS VARCHAR), ''), coalesce(CAST(seller_first_name AS VARCHAR), ''), coalesce(CAST(seller_last_name AS VARCHAR), ''), coalesce(CAST(seller_email AS VARCHAR), ''), coalesce(CAST(seller_country AS VARCHAR), ''), coalesce(CAST(seller_postal_code AS VARCHAR), ''))) AS seller_key, trim(sale_seller_id, ' ') AS source_seller_id, trim(seller_first_name, ' ') AS first_name, trim(seller_last_name, ' ') AS last_name, trim(seller_email, ' ') AS email, trim(seller_country, ' ') AS country, trim(seller_postal_code, ' ') AS postal_code
    FROM raw_mock_data)) WHERE _rn = 1
