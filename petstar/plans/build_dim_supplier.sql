-- One row per dim_supplier key; every attribute from one raw row of the key: the first by the attributes.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY supplier_key ORDER BY supplier_name NULLS FIRST, contact NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST, city NULLS FIRST, country NULLS FIRST) AS _rn
  FROM (
    SELECT sha256(concat_ws('||', coalesce(CAST(supplier_name AS VARCHAR), ''), coalesce(CAST(supplier_email AS VARCHAR), ''), coalesce(CAST(supplier_phone AS VARCHAR), ''), coalesce(CAST(supplier_city AS VARCHAR), ''), coalesce(CAST(supplier_country AS VARCHAR), ''))) AS supplier_key, trim(supplier_name, ' ') AS supplier_name, trim(supplier_contact, ' ') AS contact, trim(supplier_email, ' ') AS email, trim(supplier_phone, ' ') AS phone, trim(supplier_address, ' ') AS address, trim(supplier_city, ' ') AS city, trim(supplier_country, ' ') AS country
    FROM raw_mock_data)) WHERE _rn = 1
