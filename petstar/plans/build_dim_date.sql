-- Distinct parsed sale dates with their calendar parts.
SELECT DISTINCT CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_key, dt AS date, CAST(year(dt) AS INTEGER) AS year,
  CAST(quarter(dt) AS INTEGER) AS quarter, CAST(month(dt) AS INTEGER) AS month,
  CAST(day(dt) AS INTEGER) AS day, strftime(dt, '%B') AS month_name
FROM (SELECT CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS dt FROM raw_mock_data) WHERE dt IS NOT NULL
