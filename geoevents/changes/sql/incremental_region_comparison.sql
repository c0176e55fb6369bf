select
    region,
    count(*) as total_count,
    count(*) filter (category_group = 'hazard') as hazard_count,
    count(*) filter (category_group = 'landmark') as landmark_count,
    count(*) filter (category_group = 'anomaly') as anomaly_count,
    round(1e4 * hazard_count / total_count) / 100 as risk_index,
    round(1e4 * landmark_count / total_count) / 100 as tourism_index,
    count(message_id) as added_count
from (select * from records union all by name select * from messages)
where located and category is not null
group by region
