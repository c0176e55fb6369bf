select
    category,
    lat as latitude,
    lon as longitude,
    name,
    date,
    count(*) as record_count,
    count(distinct [description]) as description_count
from records
group by category, lat, lon, name, date
having count(*) > 1
