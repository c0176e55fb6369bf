select
    correction_id,
    issued_at,
    category,
    lat as latitude,
    lon as longitude,
    name,
    date,
    change_kind = 'delete' as deleted,
    if(deleted, null, description) as description
from corrections
qualify row_number() over (partition by category, lat, lon, name, date order by issued_at desc, correction_id desc) = 1
