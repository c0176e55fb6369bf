with placed as (
    select *, count(*) over (partition by lat, lon) as pile, count(*) filter (located) over () as located_count
    from records
),
judged as (
    select
        *,
        case
            when coalesce(category_group, 'other') = 'other' then 'bad_category'
            when not on_globe or (lat = 0 and lon = 0) then 'bad_location'
            when pile >= 10 and pile * 100 >= located_count then 'bad_location'
            when row_number() over (partition by category, lat, lon, name, date, description) > 1 then 'copy'
        end as reason
    from placed
)
select
    region,
    count(*) as raw_count,
    count(*) filter (reason = 'bad_category') as bad_category_count,
    count(*) filter (reason = 'bad_location') as bad_location_count,
    count(*) filter (reason = 'copy') as copy_count,
    count(*) filter (reason is null) as kept_count,
    round(1e4 * count(*) filter (reason is null and category_group = 'hazard') / nullif(kept_count, 0)) / 100
        as risk_index,
    round(1e4 * count(*) filter (reason is null and category_group = 'landmark') / nullif(kept_count, 0)) / 100
        as tourism_index
from judged
group by region
