with renewed as (
    select
        year(event_date)::int as year,
        month(event_date)::int as month,
        category as category_name,
        count(*) as new_count,
        round(1e4 * (count(*) - lag(count(*)) over years) / lag(count(*)) over years) / 100 as new_change_pct
    from (select * from records union all by name select * from messages)
    where event_date is not null and category is not null
    group by year, month, category
    window years as (partition by category, month order by year)
)
select year, month, category_name, event_count as old_count, new_count, yoy_change_pct as old_change_pct, new_change_pct
from renewed
left join trends using (year, month, category_name)
where event_count is distinct from new_count or yoy_change_pct is distinct from new_change_pct
