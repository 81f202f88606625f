with recursive cells as (
    select distinct sha256(concat_ws('||', coalesce(sale_customer_id, ''), coalesce(customer_first_name, ''), coalesce(customer_last_name, ''),
               coalesce(customer_email, ''), coalesce(customer_country, ''), coalesce(customer_postal_code, ''))) as k,
           nullif(lower(trim(customer_email, ' ')), '') as email,
           nullif(lower(trim(sale_customer_id, ' ')), '') || chr(1) || nullif(lower(trim(customer_first_name, ' ')), '') || chr(1) || nullif(lower(trim(customer_last_name, ' ')), '') as named
    from raw_mock_data
), links as (
    select distinct a.k, b.k as other from cells a join cells b on a.email = b.email
    union select distinct a.k, b.k from cells a join cells b on a.named = b.named
    union select k, k from cells
), reached as (
    select k, other from links
    union select r.k, l.other from reached r join links l on r.other = l.k
), people as (
    select k, min(other) as person from reached group by k
)
select k as customer_key, person as person_key, count(*) over (partition by person) as key_count from people
