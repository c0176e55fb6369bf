with old_cells as (
    select
        region,
        count(*) as total_count,
        round(1e4 * count(*) filter (category_group = 'hazard') / count(*)) / 100 as risk_index
    from prior_records
    where located and category is not null
    group by region
)
select
    case
        when coalesce(old_cells.total_count, 0) < 10 then 'Unrated'
        when old_cells.risk_index > 50 then 'High Risk (>50%)'
        when old_cells.risk_index > 20 then 'Medium Risk (20-50%)'
        else 'Low Risk (<20%)'
    end as old_level,
    coalesce(cells.risk_level, 'Unrated') as new_level,
    count(*) as region_count,
    sum(coalesce(old_cells.total_count, 0))::bigint as old_events,
    sum(coalesce(cells.total_count, 0))::bigint as new_events
from old_cells
full join cells using (region)
group by all
