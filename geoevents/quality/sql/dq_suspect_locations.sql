select
    lat as latitude,
    lon as longitude,
    case
        when not on_globe then 'off_globe'
        when lat = 0 and lon = 0 then 'origin'
        when count(*) >= 10 and count(*) * 100 >= sum(count(*)) over () then 'pile'
    end as reason,
    count(*) as record_count,
    count(distinct category) as category_count,
    round(1e4 * count(*) / sum(count(*)) over (partition by region)) / 100 as cell_pct
from records
where located
group by lat, lon, on_globe, region
qualify reason is not null
