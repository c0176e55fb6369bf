select
    region,
    cell_row,
    cell_column,
    count(*) as total_count,
    count(*) filter (category_group = 'hazard') as hazard_count,
    count(*) filter (category_group = 'landmark') as landmark_count,
    count(*) filter (category_group = 'anomaly') as anomaly_count,
    round(1e4 * hazard_count / total_count) / 100 as risk_index,
    round(1e4 * landmark_count / total_count) / 100 as tourism_index,
    case
        when total_count < 10 then 'Unrated'
        when risk_index > 50 then 'High Risk (>50%)'
        when risk_index > 20 then 'Medium Risk (20-50%)'
        else 'Low Risk (<20%)'
    end as risk_level
from records
where located and category is not null
group by region, cell_row, cell_column
