with rings as (
    select *
    from territories
    where len(boundary) >= 3
        and len([c for c in boundary if abs(c.latitude) <= 90 and abs(c.longitude) <= 180]) = len(boundary)
),
edges as (select territory_id, unnest(boundary) as a, unnest(boundary[2:] || boundary[:1]) as b from rings),
inside as (
    select territory_id, category_group
    from (select row_number() over () as record_no, * from records where on_globe and category is not null)
    join edges on lat >= least(a.latitude, b.latitude) and lat < greatest(a.latitude, b.latitude)
    where lon < a.longitude + (lat - a.latitude) / (b.latitude - a.latitude) * (b.longitude - a.longitude)
    group by territory_id, record_no, category_group
    having count(*) % 2 = 1
)
select
    territory_id,
    territory_name,
    count(category_group) as total_count,
    count(*) filter (category_group = 'hazard') as hazard_count,
    count(*) filter (category_group = 'landmark') as landmark_count,
    count(*) filter (category_group = 'anomaly') as anomaly_count,
    round(1e4 * hazard_count / nullif(total_count, 0)) / 100 as risk_index,
    round(1e4 * landmark_count / nullif(total_count, 0)) / 100 as tourism_index
from rings
left join inside using (territory_id)
group by territory_id, territory_name
