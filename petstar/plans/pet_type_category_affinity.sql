-- Sales per customer pet type and product pet category, with the share of the pet type's sales.
WITH cells AS (
  SELECT c.pet_type, p.pet_category, count(*) AS sales_count, count(DISTINCT f.customer_key) AS customers_count,
    CAST(sum(CAST(f.sale_total_price_num AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM fact_sales f LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_product p USING (product_key)
  GROUP BY c.pet_type, p.pet_category)
SELECT *, sales_count / sum(sales_count) OVER (PARTITION BY pet_type) AS share_of_pet_type FROM cells
