select
    name as event_name,
    description as event_description,
    category as category_name,
    if(located, lat, null) as latitude,
    if(located, lon, null) as longitude,
    event_date as full_date
from records
