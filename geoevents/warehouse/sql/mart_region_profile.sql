select
    region,
    category_group,
    category as category_name,
    count(*) as event_count,
    count(*) filter (category_group = 'hazard') as hazard_count,
    round(1e4 * hazard_count / event_count) / 100 as risk_index
from records
where located and category is not null
group by region, category_group, category
