select
    site_id,
    region,
    if(located, coalesce(total_count, 0), null) as total_count,
    if(located, coalesce(hazard_count, 0), null) as hazard_count,
    if(located, coalesce(landmark_count, 0), null) as landmark_count,
    if(located, coalesce(anomaly_count, 0), null) as anomaly_count,
    risk_index,
    tourism_index,
    coalesce(risk_level, 'Unrated') as risk_level
from sites
left join cells using (region)
