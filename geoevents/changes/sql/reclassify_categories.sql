with moved as (
    select region, count(*) as to_hazard, count(*) filter (category_group = 'landmark') as from_landmark
    from records
    where located and category in ('meteorite_landings', 'sinkholes')
    group by region
)
select
    region,
    total_count,
    risk_index as old_risk_index,
    round(1e4 * (hazard_count + to_hazard) / total_count) / 100 as new_risk_index,
    tourism_index as old_tourism_index,
    round(1e4 * (landmark_count - from_landmark) / total_count) / 100 as new_tourism_index,
    risk_level as old_level,
    case
        when total_count < 10 then 'Unrated'
        when new_risk_index > 50 then 'High Risk (>50%)'
        when new_risk_index > 20 then 'Medium Risk (20-50%)'
        else 'Low Risk (<20%)'
    end as new_level
from cells
join moved using (region)
