-- Rows per sale-month partition of the wide sales rows (one row per fact row; NULL month for undated).
SELECT strftime(sale_dt, '%Y-%m') AS partition_key, count(*) AS row_count FROM fact_sales GROUP BY ALL
