with days as (
    select
        region,
        category,
        event_date,
        count(*) as records,
        event_date - lag(event_date) over (partition by region, category order by event_date) as gap
    from records
    where located and category_group = 'hazard' and year(event_date) between 1950 and 2025
    group by region, category, event_date
)
select
    region,
    category as category_name,
    sum(records)::bigint as event_count,
    count(distinct year(event_date)) as active_years,
    round(1e4 * active_years / 76) / 100 as annual_pct,
    max(gap)::int as longest_gap_days,
    median(gap) as median_gap_days
from days
group by region, category
