-- One row per dim_store key; every attribute from one raw row of the key: the first by the attributes.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY store_name NULLS FIRST, location NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, phone NULLS FIRST, email NULLS FIRST) AS _rn
  FROM (
    SELECT sha256(concat_ws('||', coalesce(CAST(store_name AS VARCHAR), ''), coalesce(CAST(store_location AS VARCHAR), ''), coalesce(CAST(store_city AS VARCHAR), ''), coalesce(CAST(store_state AS VARCHAR), ''), coalesce(CAST(store_country AS VARCHAR), ''))) AS store_key, trim(store_name, ' ') AS store_name, trim(store_location, ' ') AS location, trim(store_city, ' ') AS city, trim(store_state, ' ') AS state, trim(store_country, ' ') AS country, trim(store_phone, ' ') AS phone, trim(store_email, ' ') AS email
    FROM raw_mock_data)) WHERE _rn = 1
