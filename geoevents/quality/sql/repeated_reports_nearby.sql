with spots as (select category, event_date, lat, lon, xyz, count(*) as records from records where on_globe group by all)
select
    category as category_name,
    event_date,
    a.lat as latitude_a,
    a.lon as longitude_a,
    b.lat as latitude_b,
    b.lon as longitude_b,
    a.records as count_a,
    b.records as count_b,
    2 * 6371 * asin(least(1, list_distance(a.xyz, b.xyz) / 2)) as distance_km
from spots as a
join spots as b using (category, event_date)
where (a.lat, a.lon) < (b.lat, b.lon) and distance_km <= 1
