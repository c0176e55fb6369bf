with profiles as (select region, category, count(*) as n from records where category is not null group by all),
rated as (
    select region, sum(n)::bigint as total, sqrt(sum(n * n)) as norm
    from profiles
    where region is not null
    group by region
    having total >= 10
),
busiest as (select * from rated order by total desc, region limit 20),
dots as (
    select a.region, b.region as other, sum(a.n * b.n) as dot
    from busiest
    join profiles as a using (region)
    join profiles as b using (category)
    group by all
),
scored as (
    select
        busiest.region,
        rated.region as similar_region,
        rated.total as similar_count,
        round(coalesce(dot, 0) / (busiest.norm * rated.norm), 6) as similarity
    from busiest
    join rated on rated.region != busiest.region
    left join dots on dots.region = busiest.region and dots.other = rated.region
)
select
    region,
    row_number() over (partition by region order by similarity desc, similar_region)::int as position,
    * exclude (region)
from scored
qualify position <= 5
