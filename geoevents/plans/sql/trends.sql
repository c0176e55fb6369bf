select
    year(event_date)::int as year,
    month(event_date)::int as month,
    ['winter', 'spring', 'summer', 'autumn'][month % 12 // 3 + 1] as season,
    category as category_name,
    category_group,
    count(*) as event_count,
    round(1e4 * (count(*) - lag(count(*)) over years) / lag(count(*)) over years) / 100 as yoy_change_pct
from records
where event_date is not null and category is not null
group by year, month, category, category_group
window years as (partition by category, month order by year)
