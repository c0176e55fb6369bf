with nearby as (
    select site_id, r.category, r.event_date, 2 * 6371 * asin(least(1, list_distance(s.xyz, r.xyz) / 2)) as km
    from sites as s
    join records as r on r.lat between s.lat - 0.2 and s.lat + 0.2
    where s.on_globe and r.on_globe and r.category_group = 'hazard' and km <= 20
)
select
    site_id,
    count(km) as hazard_count,
    count(distinct nearby.category) as category_count,
    min(km) as nearest_km,
    max(nearby.event_date) as last_date
from sites
left join nearby using (site_id)
where on_globe
group by site_id
