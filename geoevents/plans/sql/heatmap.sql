select
    region as geo_hash,
    round((sum(lat::varchar::decimal(17, 10)) * 10000)::double / count(*)) / 1e4 + 0 as latitude,
    round((sum(lon::varchar::decimal(17, 10)) * 10000)::double / count(*)) / 1e4 + 0 as longitude,
    category_group,
    count(*) as event_count
from records
where located and category is not null
group by region, category_group
