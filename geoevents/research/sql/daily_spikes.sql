with days as (
    select
        category as category_name,
        event_date,
        count(*) as event_count,
        count(distinct region) as region_count,
        coalesce(sum(count(*)) over baseline, 0) as total,
        coalesce(sum(count(*) * count(*)) over baseline, 0) as squares
    from records
    where category is not null and event_date is not null
    group by category, event_date
    window baseline as (partition by category order by event_date range between 365 preceding and 1 preceding)
)
select category_name, event_date, event_count, total / 365 as baseline_mean, region_count
from (select *, 365 * event_count - total as excess from days)
where event_count >= 3 and excess > 0 and excess * excess > 16 * (365 * squares - total * total)
