select
    correction_id,
    category,
    lat as latitude,
    lon as longitude,
    name,
    date,
    description,
    (count(*) filter (change_kind = 'upsert') over history)::int as version_no,
    issued_at as valid_from,
    lead(issued_at) over history as valid_to,
    lead(change_kind) over history as ended_by
from corrections
window history as (partition by category, lat, lon, name, date order by issued_at, correction_id)
qualify change_kind = 'upsert'
