select
    lat as latitude,
    lon as longitude,
    region as geo_hash,
    case when bool_and(is_new) then 'new' when bool_or(is_new) then 'kept' else 'retired' end as status
from (select true as is_new, * from records union all select false, * from prior_records)
where located
group by lat, lon, region
