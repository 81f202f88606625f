-- Sale lines whose total differs from quantity times unit price by more than half a cent.
SELECT sale_key, source_file, source_row_id, sale_quantity_int, product_price_num, sale_total_price_num,
  CAST(round(CAST(product_price_num AS DECIMAL(30,10)) * sale_quantity_int, 2) AS DOUBLE) AS expected_total
FROM fact_sales
WHERE sale_quantity_int IS NOT NULL AND product_price_num IS NOT NULL AND sale_total_price_num IS NOT NULL
  AND abs(sale_total_price_num - sale_quantity_int * product_price_num) > 0.005
