-- Mean ratio of revenue to its centred twelve-month mean, per month of the year.
WITH sold AS (
  SELECT date_trunc('month', sale_dt) AS m, sum(CAST(sale_total_price_num AS DECIMAL(18,2))) AS rev
  FROM fact_sales WHERE sale_dt IS NOT NULL GROUP BY 1),
series AS (SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM sold),
revenue AS (SELECT series.m, coalesce(CAST(rev AS DOUBLE), 0) AS rev FROM series LEFT JOIN sold ON series.m = sold.m),
trends AS (
  SELECT a.m, a.rev, sum(b.rev * CASE WHEN abs(date_diff('month', a.m, b.m)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
  FROM revenue a JOIN revenue b ON abs(date_diff('month', a.m, b.m)) <= 6 GROUP BY a.m, a.rev HAVING count(*) = 13)
SELECT CAST(n AS INTEGER) AS month, avg(rev / nullif(trend, 0)) AS seasonal_index, count(rev / nullif(trend, 0)) AS years_used
FROM range(1, 13) t(n) LEFT JOIN trends ON month(m) = n GROUP BY n
