with bought as (
    select distinct customer_key, product_key from fact_sales where customer_key is not null and product_key is not null
), sizes as (
    select product_key, count(*) as n from bought group by product_key
), alike as (
    select a.product_key as p, b.product_key as q, count(*) / sqrt(any_value(x.n)::double * any_value(y.n)) as similarity
    from bought a join bought b on a.customer_key = b.customer_key and a.product_key <> b.product_key
    join sizes x on x.product_key = a.product_key join sizes y on y.product_key = b.product_key
    group by a.product_key, b.product_key
), scored as (
    select b.customer_key, s.q as product_key, round(sum(s.similarity), 9) as score
    from bought b join alike s on s.p = b.product_key group by b.customer_key, s.q
)
select customer_key, cast(row_number() over (partition by customer_key order by score desc, product_key) as int) as rank_position, product_key, score
from scored anti join bought using (customer_key, product_key)
where score > 0
qualify rank_position <= 10
