with shares as (
    select region, category, count(*) as n, sum(count(*)) over (partition by region)::bigint as total_count
    from records
    where located and category is not null
    group by region, category
)
select
    region,
    total_count,
    count(*) as category_count,
    first(category order by n desc, category) as leading_category,
    round(1e4 * max(n) / total_count) / 100 as leading_pct,
    1 / sum((n / total_count) ** 2) as diversity
from shares
where total_count >= 10
group by region, total_count
