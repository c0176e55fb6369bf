with landmarks as (
    select lat, lon, xyz, count(*) as landmark_count
    from records
    where on_globe and category_group = 'landmark'
    group by all
),
measured as (
    select
        site_id,
        landmarks.lat as latitude,
        landmarks.lon as longitude,
        2 * 6371 * asin(least(1, list_distance(sites.xyz, landmarks.xyz) / 2)) as distance_km,
        landmark_count
    from sites
    join landmarks on sites.on_globe and sites.purpose = 'tourism'
)
select
    site_id,
    row_number() over (partition by site_id order by round(distance_km * 1000), latitude, longitude)::int as position,
    * exclude (site_id)
from measured
qualify position <= 3
