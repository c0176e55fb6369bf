with covered as (select * from trends where year between 1950 and 2025),
calendar as (
    select category_name, (1950 + step // 12)::int as year, (step % 12 + 1)::int as month
    from (select distinct category_name, unnest(range(912)) as step from (select distinct category_name from covered))
),
filled as (
    select category_name, year, month, coalesce(event_count, 0) as event_count
    from calendar
    left join covered using (category_name, year, month)
)
select
    *,
    if(year > 1950 or month = 12, sum(event_count) over (months rows 11 preceding), null)::bigint as rolling_12_count,
    round(
        1e4 * (event_count - lag(event_count, 12) over months) / nullif(lag(event_count, 12) over months, 0)
    ) / 100 as yoy_change_pct
from filled
window months as (partition by category_name order by year, month)
